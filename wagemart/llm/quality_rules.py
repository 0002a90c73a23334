"""Remove low-quality lines, then reject documents that lose too much text or are too repetitive.

Runs as a single projection of built-in Spark functions, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.llm.documents import SPACES, WORD, let, select_texts, split_words

SYMBOL = r"[#*$%&|<>]"

# Common navigation link text and boilerplate on web pages.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "about us",
    "contact us",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "released under",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)

_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
_SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]*"""
_NOISE = r"[!?]{2,}|[#*$%&|<>]{2,}"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    min_menu_separators: int = 2
    max_menu_entry_words: int = 4
    max_boilerplate_words: int = 30
    max_noisy_word_share: float = 0.25
    min_unfinished_words: int = 10
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def broken_by(self, line: Column) -> Column:
        """Return the first rule that a line violates, or null. Lines without words always pass.

        - `navigation`: a link label, or short entries between menu separators.
        - `boilerplate`: a short line with a phrase from legal or cookie notices.
        - `punctuation`: too many symbol runs per word, or a short line with no final punctuation.
        """

        def classify_line(n_words: Column) -> Column:
            stripped = F.btrim(line, F.lit(SPACES))
            n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
            min_separators = F.greatest(
                F.lit(self.min_menu_separators),
                n_words / (self.max_menu_entry_words + 1),
            )
            is_menu = (n_separators >= min_separators) | stripped.rlike(
                f"^{_regex_alternation(NAVIGATION_LABELS)}$"
            )
            is_short = n_words <= self.max_boilerplate_words
            is_noisy = (
                F.regexp_count(line, F.lit(_NOISE))
                > self.max_noisy_word_share * n_words
            )
            ends_sentence = stripped.rlike(f"{_SENTENCE_END}$")
            is_fragment = (n_words < self.min_unfinished_words) & ~ends_sentence
            return (
                F.when(n_words == 0, None)
                .when(is_menu, "navigation")
                .when(
                    is_short & line.rlike(_regex_alternation(BOILERPLATE_PHRASES)),
                    "boilerplate",
                )
                .when(is_noisy | is_fragment, "punctuation")
            )

        return let(F.regexp_count(line, F.lit(WORD)), classify_line)


def _regex_alternation(phrases: tuple[str, ...]) -> str:
    return "(?i:" + "|".join(rf"\Q{phrase}\E" for phrase in phrases) + ")"


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and clean the text of every row, regardless of its id.

    Metrics on the full input text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier one) and `n_repeat_words` (words in repeated windows).
    `base_failed` flags too few words or too many repeated words, including null and empty texts.

    The output `text` excludes lines that violate a rule, `broken_rules` lists those rules, and
    `lost_share` is the fraction of characters in those lines. `kept` is true unless the row is
    `base_failed` or its `lost_share` exceeds `max_lost_share`.
    """
    classified_lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(line.alias("text"), rules.broken_by(line).alias("rule")),
    )
    # Generator expressions are evaluated once per row, even if a later filter is pushed down.
    metrics = (
        select_texts(docs)
        .select("*", F.inline(F.transform(F.array(classified_lines), _line_metrics)))
        .select(
            "*",
            F.inline(
                F.transform(F.array(split_words(F.col("text"))), _word_metrics(rules))
            ),
        )
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    lost_share = F.col("lost_chars") / F.greatest(F.length("text"), F.lit(1))
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        "n_removed_lines",
        "broken_rules",
        lost_share.alias("lost_share"),
        F.col("cleaned").alias("text"),
    )


def _line_metrics(lines: Column) -> Column:
    removed = F.filter(lines, lambda line: line.rule.isNotNull())
    non_blank = F.filter(lines.text, lambda line: line.rlike(WORD))
    return F.struct(
        (F.size(non_blank) - F.size(F.array_distinct(non_blank)))
        .cast("long")
        .alias("n_dup_lines"),
        F.size(removed).cast("long").alias("n_removed_lines"),
        F.sort_array(F.array_distinct(removed.rule)).alias("broken_rules"),
        F.length(F.concat_ws("", removed.text)).alias("lost_chars"),
        F.concat_ws("\n", F.filter(lines, lambda line: line.rule.isNull()).text).alias(
            "cleaned"
        ),
    )


def _word_metrics(rules: QualityRules) -> Callable[[Column], Column]:
    return lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        count_repeated_words(words, rules.repeat_window)
        .cast("long")
        .alias("n_repeat_words"),
    )


def count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by n-grams of `window` words that occur more than once in the array.

    Integers sort much faster than strings, so each n-gram's start index is packed into the low 32
    bits of its hash. Only n-grams with duplicate high 32 bits are compared as strings.
    """

    def build_sorted_hashes(word_hashes: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            ngram = (F.get(word_hashes, start + offset) for offset in range(window))
            return F.shiftleft(F.xxhash64(*ngram), 32).bitwiseOR(start)

        return F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - window), hash_ngram)
        )

    def extract_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(" ", F.slice(words, start + 1, window))
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(window)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), build_sorted_hashes)
    candidates = F.transform(
        _find_adjacent_duplicates(hashes, lambda packed: F.shiftright(packed, 32)),
        extract_ngram,
    )
    repeated = _find_adjacent_duplicates(
        F.sort_array(candidates), lambda candidate: candidate.text
    )
    return F.when(F.size(words) <= window, 0).otherwise(
        let(F.sort_array(repeated.start), count_covered_words)
    )


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""

    def select_duplicates(array: Column) -> Column:
        def is_duplicate(element: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(array, index + offset)) for offset in (-1, 1)
            )
            return (key(element) == prev_key) | (key(element) == next_key)

        return F.filter(array, is_duplicate)

    return let(sorted_array, select_duplicates)
