"""Synthetic training data for bootstrapping the personal data tagger. All identities are fictional.

The examples cover common PII formats and the cue words that precede them. Labelled lines from your
own corpus use the same schema and can be added with ``unionByName``.
"""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from histomill.llm.invented_text import (
    fill_digit_template,
    generate_pseudoword,
    generate_prose,
)
from histomill.llm.personal_data import TAGGED_CARD, is_valid_for_kind
from histomill.workspace import create_small_dataframe

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Common given and family names from many countries.
_GIVEN_NAMES = (
    "Ahmed Aisha Alice Amina Amit Andrea Andrew Angela Anita Anna Antonio Arjun Barbara Brian "
    "Carlos Carmen Catherine Charles Chinedu Claire Daniel David Deepak Diego Dmitri Elena "
    "Elizabeth Emily Emma Eric Fatima Francesca George Giovanni Hannah Hans Hassan Helen Hiroshi "
    "Ibrahim Ingrid Isabel Ivan James Jane Jennifer Jessica Jing John Jorge Joseph Juan Julia "
    "Karen Kenji Kevin Klaus Kwame Lars Laura Linda Lisa Lucas Luis Marco Margaret Maria Marie "
    "Mary Matthew Mei Michael Miguel Mohammed Natalia Ngozi Nicolas Olga Oliver Omar Patricia "
    "Paul Pedro Peter Pierre Priya Rachel Rahul Richard Robert Sarah Sofia Stefan Steven Susan "
    "Thomas Wei William Yuki Yusuf"
).split()
_FAMILY_NAMES = (
    "Anderson Brown Chen Clark Cohen Davis Dubois Fernandez Fischer Garcia Gonzalez Gupta "
    "Hernandez Ivanov Jackson Johnson Jones Khan Kim Kowalski Kumar Lee Liu Lopez Martin Martinez "
    "Miller Moore Müller Murphy Nguyen Novak Okafor Patel Perez Robinson Rodriguez Rossi Sanchez "
    "Santos Sato Schmidt Sharma Silva Singh Smith Suzuki Tanaka Taylor Thompson Wang Weber "
    "Williams Wilson Zhang"
).split()
# Words that are capitalised in the names of teams, places and documents.
_TITLE_WORDS = (
    "Annual Bank Board Central City Committee Company Council Customer Data Department Desk "
    "Development European General Group Health Help Hospital Human Information Institute Legal "
    "Management Marketing Medical National New North Office Policy Privacy Product Public Report "
    "Research Resources Sales Security Service Services South States Support Systems Team "
    "Technical United University"
).split()
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_STREET_WORDS = (
    "Street Road Avenue Lane Drive Boulevard Court Square Way Ave Rd".split()
)
_DATE_TEMPLATES = [
    "19##-0%-1#",
    "1#/0%/19##",
    "2#.0%.20##",
    "% {month} 19##",
    "{month} 1#, 19##",
]
_NAME_CUES = "to|by|from|with|and|met|said|asked|thanks|contact|Dear|signed by".split(
    "|"
)

# Entries are (span kind, preceding cue words, value templates). An empty string means no cue.
_PII_TEMPLATES = [
    (
        "name",
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Herr|Frau|Madame|Monsieur|Señor|Señora|Dear".split(
            "|"
        ),
        ["{word}", "{word} {other}", "{given} {word}"],
    ),
    (
        "name",
        "my name is|Name:|signed by|written by|contact|Contact:|Patient:|Regards,".split(
            "|"
        ),
        ["{word} {other}", "{given} {word}", "{given} {word} {other}"],
    ),
    ("name", _NAME_CUES, ["{given} {family}", "{word} {family}", "{given} {word}"]),
    ("name", [""], ["{given} {word}", "{given} {word}", "{given} {word} {family}"]),
    ("name", [""], ["{given} {word}", "{word} {family}"]),
    ("name", [""], ["{given} {word}", "{word} {family}", "{given} {family}"]),
    (
        "address",
        ["", "", "lives at", "Address:", "send it to"],
        [
            "{house} {word} {street}",
            "{house} {word} {other} {street}",
            "{house} rue {word}",
        ],
    ),
    (
        "telephone",
        ["", "", "", "call", "Tel.", "Phone:", "mobile"],
        [
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "+% (%##) ###-####",
            "+%# ## #### ####",
        ],
    ),
    ("national_id", ["", "SSN", "SSN:", "social security number"], ["###-##-####"]),
    (
        TAGGED_CARD,
        ["", "", "card"],
        ["#" * 16, "#### #### #### ####", "####-####-####-####"],
    ),
    (
        "bank_account",
        ["", "IBAN", "account"],
        ["DE" + "#" * 20, "ES" + "#" * 22, "FR" + "#" * 25],
    ),
    (
        "birth_date",
        ["born", "born on", "DOB", "DOB:", "date of birth:", "geboren am"],
        _DATE_TEMPLATES,
    ),
]

# Numbers and capitalised phrases that resemble PII but should not be tagged.
_HARD_NEGATIVE_TEMPLATES = [
    *_DATE_TEMPLATES,
    *[
        "%",
        "%#",
        "%##",
        "19##",
        "20##",
        "%,###",
        "%##,###",
        "%.#",
        "%.##.#",
        "$%#.##",
        "1#:##",
    ],
    *[
        "19##-20##",
        "pages %#-%##",
        "Version %.0.",
        "version %.",
        "order %#####",
        "% {word}",
    ],
    *[
        "{word} {other}",
        "the {word} {other} {word},",
        "the {word} {street}",
        "in {month}",
    ],
    *[
        "by. {word}",
        "by. {word}. {other}",
        "is. {word}",
        "by {word}",
        "is {word}",
        "name. {word}",
    ],
    *[
        f"{cue} {{title}} {{other_title}}"
        for cue in ("the", "to", "contact", "Dear", "signed by")
    ],
    *[
        "{title} {other_title}",
        "Contact: {title} {other_title}",
        "written by {word} {title}",
    ],
    *[
        "{word} {lower_name}",
        "is. {word} {lower_name}",
        "{lower_name} {word}",
        "{lower_name}",
    ],
    *["{word} {word} {word} {word}", "under the ABC {word} {other},", "AB CD-EF %.0."],
    *[
        "a%f#c##e#b#d",
        "key=%#ab#c#d##",
        '= "%e#f##a#b#c#"',
        "ABCD%EF#GHIJ##KL",
        "a.b@c%.example",
    ],
]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate labelled lines matching `EXAMPLES_SCHEMA`, about half of which contain PII."""
    rng = Random(seed)
    return create_small_dataframe(
        spark, (_generate_example(rng) for _ in range(n_examples)), EXAMPLES_SCHEMA
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans, style = "", [], rng.random()
    for _ in range(rng.randint(1, 2)):
        text = _append_filler_words(rng, text, style)
        if rng.random() < 0.5:
            kind, cues, templates = rng.choice(_PII_TEMPLATES)
            text += f"{rng.choice(cues)} ".lstrip()
            value = _fill_template(rng, rng.choice(templates))
            while kind == TAGGED_CARD and not is_valid_for_kind(kind, value):
                value = _fill_template(rng, rng.choice(templates))
            spans.append((kind, len(text), len(text) + len(value)))
        else:
            value = _fill_template(rng, rng.choice(_HARD_NEGATIVE_TEMPLATES))
        text += value + rng.choice(["", "", "", "", ",", ".", "!!", "***"]) + " "
    return _append_filler_words(rng, text, style).rstrip(), spans


def _append_filler_words(rng: Random, text: str, style: float) -> str:
    """Append up to six space-terminated words: usually prose, else all caps, markup or title case."""
    words = generate_prose(rng, rng.randint(0, 6), text[-2:] in ("", ". ")).split()
    if style < 0.08:
        words = [word.upper() + rng.choice(["", "!!"]) for word in words]
    elif style < 0.16:
        words = [word + rng.choice(string.punctuation) * 3 for word in words]
    elif style < 0.28:
        words = [word.capitalize() for word in words]
    return text + "".join(f"{word} " for word in words)


def _fill_template(rng: Random, template: str) -> str:
    return fill_digit_template(rng, template).format(
        word=generate_pseudoword(rng, 2).capitalize(),
        other=generate_pseudoword(rng, 2).capitalize(),
        given=rng.choice(_GIVEN_NAMES),
        family=rng.choice(_FAMILY_NAMES),
        lower_name=rng.choice(rng.choice([_GIVEN_NAMES, _FAMILY_NAMES])).lower(),
        title=rng.choice(_TITLE_WORDS),
        other_title=rng.choice(_TITLE_WORDS),
        month=rng.choice(_MONTHS),
        street=rng.choice(_STREET_WORDS),
        house=rng.randrange(1, 10 ** rng.randint(1, 4)),
    )
