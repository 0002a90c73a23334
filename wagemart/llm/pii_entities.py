"""Detect PII and secrets in text with Spark regular expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagemart.llm.pii_names import NAME_WORD, WORD_END, WORD_START, split_name_words

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"

# The vendor prefix or config key that identifies a secret. It is preserved in the output.
SECRET_PREFIX = (
    r"(?:A[KS]IA(?=[A-Z0-9]{16}\b)|(?:gh[opsru]_|sk-|xox[abprs]-)(?=[\w-]{20})"
    r"|(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]key)[\"']?"
    r"(?: {0,3}= {0,3}| {0,3}: {0,3}(?=\S{0,64}\d))[\"']?)"
)

# Order matters: the first pattern that matches at a position takes precedence.
PATTERNS = {
    "secret": SECRET_PREFIX + r"[^\s\"']{5,}[A-Za-z0-9]",
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4} ?\d{4}(?: ?\d[A-Z\d]{3}){1,5}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .()-]{0,2}\d){7,12}"
    ),
    "street": rf"\d{{1,5}} (?:{NAME_WORD} ){{1,3}}(?:Street|Avenue|Road|Lane|Drive|Boulevard)",
}


def mention_pattern(people: Column) -> Column:
    """Build a regex that matches all mentions in a text, given the `people` detected in it.

    Each word of their names matches anywhere in the text, even on its own.
    """
    names = F.array_distinct(split_name_words(F.array_join(people, " ")))
    longest_first = F.sort_array(names, asc=False)
    # The name alternation starts with a never-matching branch so that the name list can be empty.
    prefix = F.lit(rf"{WORD_START}(?:{'|'.join(PATTERNS.values())}|(?=\p{{Lu}})(?:(?!)")
    return F.concat(F.concat_ws("|", prefix, longest_first), F.lit(f")){WORD_END}"))


def classify_mention(mention: Column) -> Column:
    """Return the `PATTERNS` key for a mention that is not a name.

    Defaults to `secret`, the only kind that may need surrounding context to match.
    """
    kinds = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PATTERNS.items()
    )
    return F.coalesce(*kinds, F.lit("secret"))
