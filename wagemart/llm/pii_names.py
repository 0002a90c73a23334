"""Extract person names from text and classify them as given names or surnames across a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima "
        "Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie "
        "Mary Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Diego Edward George Giovanni Hans Henry "
        "Jacques James Javier John Joseph Juan Klaus Luis Matthew Michael Miguel Mohammed Oliver "
        "Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}
# Honorifics by gender. The trailing full stop of an abbreviation is optional when matching.
TITLES = {
    "female": "Mrs. Ms. Miss Frau Mme. Mlle. Madame Sra. Srta. Señora г-жа госпожа κυρία".split(),
    "male": "Mr. Sir Herr Monsieur Sr. Señor г-н господин κύριος".split(),
    "either": "Dr. Prof.".split(),
}
# Phrases that precede a person's name, matched case-insensitively.
NAME_CUES = (
    "my name is",
    "full name:",
    "author:",
    "patient:",
    "attn:",
    "signed by",
    "regards,",
    "sincerely,",
    "ich heiße",
    "mein name ist",
    "je m'appelle",
    "me llamo",
    "меня зовут",
    "με λένε",
)

WORD_START = r"(?<![\p{LC}\d])"
WORD_END = r"(?![\p{LC}\d])"
NAME_WORD = r"(?:O')?\p{Lu}\p{Ll}{1,24}(?:-?\p{Lu}\p{Ll}{1,24})?"

_KNOWN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_FEMALE_ENDING = "(?:a|ine|elle|ette|а|я|α|η)$"


def _regex_alternation(words: list[str]) -> str:
    return "(?:" + "|".join(words).replace(".", r"\.?") + ")"


_TITLE = _regex_alternation([title for titles in TITLES.values() for title in titles])
_WORD = f"{WORD_START}(?!{_TITLE}{WORD_END}){NAME_WORD}"
_NAME = rf"(?:{_WORD} |\p{{Lu}}\. ){{0,2}}(?:v[ao]n (?:de[nr] )?)?{_WORD}{WORD_END}"
_PERSON_PATTERNS = (
    f"{_TITLE} ",
    f"{_regex_alternation(_KNOWN_NAMES)} {_NAME}",
    rf"{NAME_WORD} {_NAME} <[^\s@]{{1,64}}@",
)
_NAME_CONTEXT_PATTERN = (
    rf"{WORD_START}(?:(?iu:{'|'.join(NAME_CUES)})\s{{1,4}}"
    rf"|(?=\p{{Lu}}|\P{{ASCII}})(?={'|'.join(_PERSON_PATTERNS)}))((?:{_TITLE} ){{0,3}}{_NAME})"
)


def extract_person_names(text: Column) -> Column:
    """Extract the distinct person names of up to three words, including their titles.

    A name is matched if it follows a title or a cue such as "my name is", starts with a known given
    name, or precedes an email address in angle brackets.
    """
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_NAME_CONTEXT_PATTERN), 1))


def split_name_words(names: Column) -> Column:
    """Split one or more names into words, excluding titles and initials."""
    return F.regexp_extract_all(names, F.lit(_WORD), 0)


def assign_name_roles(people: DataFrame) -> DataFrame:
    """Return each name word in the `person` column as `mention`, with one corpus-wide `role`.

    Known given names get `given_name`. Other words get `female_name`, `male_name` or `surname` by
    majority vote over the extracted names. The last word of a name counts as a surname unless
    nothing precedes it, and a title or known given name indicates the gender. Role ties resolve to
    `surname`, and gender ties are broken by the name's suffix.
    """
    person = F.col("person")
    mention = F.col("mention")

    def indicates_gender(gender: str) -> Column:
        given_names = [
            name
            for (_, name_gender), names in GIVEN_NAMES.items()
            if name_gender == gender
            for name in names
        ]
        return person.rlike(
            f"{WORD_START}{_regex_alternation(TITLES[gender] + given_names)} "
        ).cast("int")

    is_last_word = person.endswith(F.concat(F.lit(" "), mention))
    votes = (
        people.select(person, F.explode(split_name_words(person)).alias("mention"))
        .groupBy(mention)
        .agg(
            F.sum(F.when(is_last_word, 1).otherwise(-1)).alias("as_surname"),
            F.sum(indicates_gender("female") - indicates_gender("male")).alias(
                "as_female"
            ),
        )
    )
    return votes.select(
        mention,
        F.when(mention.isin(_KNOWN_NAMES), "given_name")
        .when(F.col("as_surname") >= 0, "surname")
        .when(
            F.col("as_female") + mention.rlike(_FEMALE_ENDING).cast("int") > 0,
            "female_name",
        )
        .otherwise("male_name")
        .alias("role"),
    )
