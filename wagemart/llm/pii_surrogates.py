"""Column expressions that generate a surrogate for each PII entity type and format it per mention.

An entity's *value* is the normalized form shared by its mentions, such as a phone number's digits.
A surrogate is generated for the value and then rendered in the format of each mention.
"""

import hmac
from collections.abc import Mapping
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagemart.llm.documents import let
from wagemart.llm.pii_entities import SECRET_PREFIX
from wagemart.llm.pii_names import GIVEN_NAMES

# Replacement alphabet for each script. Other scripts fall back to Latin.
ALPHABETS = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρστυφχψω",
    "Arabic": "ابتجحدرزسشصطعفقكلمنهوي",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Han": "王李张刘陈杨黄赵周吴徐孙马朱胡林",
}
# Synthetic names consist of consonant-vowel syllables plus a suffix for the name type.
CONSONANTS_AND_VOWELS = {
    "Latin": ("bcdfghklmnprstvw", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζθκλμνπρστφ", "αειου"),
}
NAME_ENDINGS = {
    "Latin": {
        "surname": "ley man ner son ton rez",
        "female_name": "lia na ra ssa line nette",
        "male_name": "ld rd nus mir rio bert",
    },
    "Cyrillic": {
        "surname": "нов лев кин ров",
        "female_name": "лия ния мила слава",
        "male_name": "мир слав дий лий",
    },
    "Greek": {
        "surname": "δου κου του γλου",
        "female_name": "νη ρία λίνα",
        "male_name": "νος ρης λιος",
    },
}

_HEX_DIGITS = digits + "abcdef"
_FEMININE_ENDING = "(?<=ов|ев|ин)а$"
_COUNTRY_CODE = r"^(\+(?:[17]|\d\d))?"


def normalize_mention(kind: Column, mention: Column) -> Column:
    by_kind = {
        "secret": F.regexp_replace(mention, f"^{SECRET_PREFIX}", ""),
        "surname": F.lower(F.regexp_replace(mention, _FEMININE_ENDING, "")),
        "phone": F.regexp_replace(mention, rf"{_COUNTRY_CODE}\D*|\D", ""),
        **dict.fromkeys(
            ["iban", "card", "national_id"], F.regexp_replace(mention, "[ -]", "")
        ),
    }
    return _case_by_kind(kind, by_kind, F.lower(mention))


def render_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format the surrogate with the mention's prefix, separators, case and feminine ending."""
    country_code = F.regexp_extract(mention, _COUNTRY_CODE, 0)
    by_kind = {
        "secret": F.concat(
            F.regexp_extract(mention, f"^{SECRET_PREFIX}", 0), surrogate
        ),
        "surname": F.concat(
            F.initcap(surrogate), F.regexp_extract(mention, _FEMININE_ENDING, 0)
        ),
        "street": F.initcap(surrogate),
        **dict.fromkeys(
            ["given_name", "female_name", "male_name"], F.initcap(surrogate)
        ),
        "phone": _apply_mention_format(
            mention, F.concat(F.substring(country_code, 2, 2), surrogate)
        ),
        **dict.fromkeys(
            ["iban", "card", "national_id"], _apply_mention_format(mention, surrogate)
        ),
    }
    case_matched = F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(
        surrogate
    )
    return _case_by_kind(kind, by_kind, case_matched)


def build_given_name_surrogates(key: str) -> dict[str, str]:
    """Map each known name to the next name of the same script and gender in cyclic HMAC order."""
    surrogates = {}
    for known_names in GIVEN_NAMES.values():
        names = map(str.lower, known_names)
        ordered = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        surrogates.update(zip(ordered, ordered[1:] + ordered[:1]))
    return surrogates


class SurrogateGenerator:
    """Generates surrogates from `seed`, a column with a secret digest per entity and attempt.

    A positive `slack` relaxes the formats for entities whose format has no unused values left.
    """

    def __init__(self, seed: Column, slack: int = 0):
        self._seed, self._slack = seed, slack

    def surrogate(self, kind: Column, value: Column) -> Column:
        padded = F.concat(value, F.lit("0" * self._slack))
        by_kind = {
            "secret": self._secret(padded),
            "email": self._email(value),
            "iban": self._iban(padded),
            "card": self._card(padded),
            "ipv4": self._ipv4(value),
            "ipv6": self._scramble(value, _HEX_DIGITS),
            "street": self._street(value),
        }
        name_expr = F.when(kind.isin(*NAME_ENDINGS["Latin"]), self._name(kind, value))
        return _case_by_kind(kind, by_kind, name_expr.otherwise(self._scramble(padded)))

    def _draw(self, position: Column | int, n_choices: Column | int) -> Column:
        return F.pmod(F.xxhash64(self._seed, F.lit(position)), F.lit(n_choices)).cast(
            "int"
        )

    def _pick(self, position: Column | int, alphabet: Column | str) -> Column:
        alphabet = F.lit(alphabet)
        return F.substring(alphabet, self._draw(position, F.length(alphabet)) + 1, 1)

    def _scramble(self, value: Column, alphabet: str | None = None) -> Column:
        """Replace digits with digits, and letters with letters of the same script and case."""

        def replace_char(char: Column, position: Column) -> Column:
            char_alphabet = F.when(char.rlike(r"\d"), digits)
            for script, letters in ALPHABETS.items():
                char_alphabet = char_alphabet.when(
                    char.rlike(rf"\p{{Is{script}}}"), letters
                )
            replacement = self._pick(
                position, alphabet or char_alphabet.otherwise(ascii_lowercase)
            )
            as_upper = F.when(char.rlike(r"\p{Lu}"), F.upper(replacement))
            return as_upper.when(char.rlike(r"[\p{L}\d]"), replacement).otherwise(char)

        return F.concat_ws("", F.transform(F.split(value, ""), replace_char))

    def _secret(self, value: Column) -> Column:
        as_hex = self._scramble(value, _HEX_DIGITS)
        return (
            F.when(value.rlike(r"^\d*+[a-f][a-f\d]*$"), as_hex)
            .when(value.rlike(r"^\d*+[A-F][A-F\d]*$"), F.upper(as_hex))
            .otherwise(self._scramble(value))
        )

    def _email(self, value: Column) -> Column:
        """Generate an email address with the same format and top-level domain."""
        address = F.concat(
            F.lit("a" * self._slack), F.regexp_replace(value, r"[^.]+$", "")
        )
        return F.concat(self._scramble(address), F.substring_index(value, ".", -1))

    def _card(self, value: Column) -> Column:
        """Generate a Luhn-valid card number, keeping the first digit (the card network)."""

        def compute_luhn_term(digit: Column, position: Column) -> Column:
            doubled = F.translate(digit, "123456789", "246813579")
            return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        def append_check_digit(number: Column) -> Column:
            terms = F.transform(F.split(F.reverse(number), ""), compute_luhn_term)
            total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
            return F.concat(number, F.pmod(-total, F.lit(10)).cast("string"))

        middle = self._scramble(F.substring(value, 2, F.length(value) - 2), digits)
        return let(F.concat(F.substring(value, 1, 1), middle), append_check_digit)

    def _iban(self, value: Column) -> Column:
        """Generate an IBAN with the same country code and valid mod-97 check digits."""
        country = F.substring(value, 1, 2)

        def update_remainder(remainder: Column, char: Column) -> Column:
            return (
                F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int")
                % 97
            )

        def build_iban(account: Column) -> Column:
            chars = F.split(F.concat(account, country, F.lit("00")), "")
            check_digits = 98 - F.aggregate(chars, F.lit(0), update_remainder)
            return F.concat(
                country, F.lpad(check_digits.cast("string"), 2, "0"), account
            )

        return let(self._scramble(F.substr(value, F.lit(5))), build_iban)

    def _ipv4(self, value: Column) -> Column:
        """Generate an IPv4 address, keeping each octet's digit count unless `slack` is set."""

        def replace_octet(octet: Column, position: Column) -> Column:
            if self._slack:
                return self._draw(position, 256)
            minimum = F.element_at(F.lit([1, 10, 100]), F.length(octet))
            return minimum + self._draw(
                position, F.least(10 * minimum, F.lit(255)) - minimum
            )

        return F.concat_ws(
            ".", F.transform(F.split(value, r"\."), replace_octet).cast("array<string>")
        )

    def _name(self, kind: Column, value: Column) -> Column:
        """Generate a name of the given kind in the value's script."""

        def generate_name(script: str) -> Column:
            letter_sets = enumerate(CONSONANTS_AND_VOWELS[script] * (2 + self._slack))
            endings = F.split(_case_by_kind(kind, NAME_ENDINGS[script], F.lit("")), " ")
            ending = F.get(endings, self._draw(-1, F.size(endings)))
            return F.concat(
                *(self._pick(i, letters) for i, letters in letter_sets), ending
            )

        names = {script: generate_name(script) for script in CONSONANTS_AND_VOWELS}
        cases = (
            F.when(value.rlike(rf"^\p{{Is{script}}}"), name)
            for script, name in names.items()
        )
        return F.coalesce(*cases, names["Latin"])

    def _street(self, value: Column) -> Column:
        """Generate a street address with the same house number length and street suffix."""
        trailing_digits = self._scramble(
            F.regexp_extract(value, r"^\d(\d*)", 1), digits
        )
        number = F.concat(self._pick(-2, digits[1:]), trailing_digits)
        suffix = F.substring_index(value, " ", -1)
        return F.concat_ws(" ", number, self._name(F.lit("surname"), suffix), suffix)


def _case_by_kind(
    kind: Column, by_kind: Mapping[str, Column | str], default: Column
) -> Column:
    return F.coalesce(
        *(F.when(kind == name, expr) for name, expr in by_kind.items()), default
    )


def _apply_mention_format(mention: Column, chars: Column) -> Column:
    """Replace the mention's letters and digits with `chars`, appending any extra characters."""
    separators = F.split(mention, "[A-Za-z0-9]")
    pairs = F.zip_with(
        separators, F.split(chars, ""), lambda sep, char: F.concat_ws("", sep, char)
    )
    return F.concat_ws("", pairs)
