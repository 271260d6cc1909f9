"""Generate synthetic words and sentences to use as filler text in training examples."""

import string
from random import Random

# Common function words in English, French, German and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for on with as was be by at are this from or an not my "
    "le la les de des du et en un une que qui dans pour sur par au est pas "
    "der die das und den zu von mit sich auf für ist im dem nicht ein eine als auch "
    "el los las del se por con no su para al lo y"
).split()

_ONSETS = ["", "", *"bcdfghjklmnprstvwz", "ch", "sh", "st", "tr", "th", "ñ"]
_VOWELS = [*"aeiou" * 3, "ai", "ea", "ou", "é", "ö", "í"]
_ENDINGS = ["", "", "", "n", "r", "s", "l", "nd", "ng"]


def generate_pseudoword(rng: Random, min_syllables: int = 1) -> str:
    """Generate a pronounceable pseudoword from random syllables."""
    n_syllables = rng.randint(min_syllables, 3)
    parts = (_ONSETS, _VOWELS, _ENDINGS) * n_syllables
    return "".join(map(rng.choice, parts))


def generate_prose(rng: Random, n_words: int, is_sentence_start: bool = True) -> str:
    """Generate a mix of function words and pseudowords with punctuation and capitalisation."""
    words = []
    for _ in range(n_words):
        word = (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.35
            else generate_pseudoword(rng)
        )
        if is_sentence_start or rng.random() < 0.03:
            word = word.capitalize()
        words.append(word + rng.choices(["", ",", "."], [80, 8, 12])[0])
        is_sentence_start = words[-1].endswith(".")
    return " ".join(words)


def fill_digit_template(rng: Random, template: str) -> str:
    """Replace each placeholder with a random digit: 0-9 for ``#`` and 1-9 for ``%``."""
    choices = {"#": string.digits, "%": string.digits[1:]}
    return "".join(
        rng.choice(choices.get(character, character)) for character in template
    )
