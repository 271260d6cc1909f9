"""Labelled training data to bootstrap the secret classifier. All credentials are synthetic.

Reviewed findings from your own corpus use the same schema and can be added with ``unionByName``.
"""

import string
import uuid
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from histomill.llm.invented_text import generate_pseudoword, generate_prose
from histomill.llm.secret_scan import FINDINGS_SCHEMA
from histomill.workspace import create_small_dataframe

_HEX = string.digits + "abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Prefix, alphabet and suffix length of well-known access token formats.
_TOKEN_FORMS = [
    ("AKIA", _BASE32, 16),
    ("ASIA", _BASE32, 16),
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _BASE62 + "_-", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("xoxb-", _BASE62 + "-", 48),
    ("sk_live_", _BASE62, 24),
    ("eyJ", _BASE62 + "._", 120),
]

# Key names that precede secrets, and those that precede non-secret opaque strings.
_SECRET_NAMES = (
    "password passwd pwd secret token api_key access_key client_secret auth".split()
)
_NON_SECRET_NAMES = (
    "commit revision sha md5 checksum digest hash etag integrity uuid request_id cache_key "
    "public_key image/png;base64"
).split()
_PLACEHOLDERS = (
    "changeme password example your_{0}_here YOUR_{1} <{0}> ${{{1}}} {{{{{0}}}}} xxxxxxxxxxxx "
    "************ 00000000 12345678 abcdefgh os.environ[ get_{0}() self.{0} config.{0} REDACTED"
).split()

_SECRET_PATHS = ".env config/production.yml deploy/credentials.json settings.py".split()
_NON_SECRET_PATHS = (
    "README.md docs/use.rst tests/fixtures.py package-lock.json .env.example".split()
)


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Iterable[str],
    n_findings: int = 3000,
    seed: int = 0,
) -> DataFrame:
    """Generate rows matching `FINDINGS_SCHEMA`, half of them labelled as secrets. Non-secret
    identifiers are built from words in `dictionary`."""
    rng = Random(seed)
    words = sorted(dictionary) or ["example"]
    rows = (_generate_finding(rng, words, i % 2 == 0) for i in range(n_findings))
    return create_small_dataframe(spark, rows, FINDINGS_SCHEMA)


def _generate_finding(rng: Random, words: list[str], is_secret: bool) -> tuple:
    name, value = (
        _generate_secret(rng) if is_secret else _generate_hard_negative(rng, words)
    )
    prefix = name and name + rng.choice(["=", ' = "', ": ", " "])
    correlated_paths = (
        _SECRET_PATHS if is_secret == (rng.random() < 0.85) else _NON_SECRET_PATHS
    )
    path = rng.choice(
        [rng.choice(correlated_paths), f"src/{generate_pseudoword(rng)}", None]
    )
    return (
        value,
        f"{generate_prose(rng, 4)} {prefix}",
        f" {generate_prose(rng, 3)}",
        path,
        is_secret,
    )


def _generate_secret(rng: Random) -> tuple[str, str]:
    """Generate a (key name, value) pair for a secret. The key name may be empty."""
    name = rng.choice(_SECRET_NAMES)
    draw = rng.random()
    if draw < 0.35:
        prefix, alphabet, length = rng.choice(_TOKEN_FORMS)
        return rng.choice(["", "", name]), prefix + _random_string(
            rng, alphabet, length
        )
    if draw < 0.4:
        return "-----BEGIN RSA PRIVATE KEY-----", _random_string(
            rng, _BASE64, rng.randint(200, 900)
        )
    alphabet = rng.choice([_HEX, _HEX, _BASE62, _BASE64, _BASE62 + "!#$%&*@" * 2])
    return name, _random_string(
        rng, alphabet, rng.choice([rng.randint(8, 24), 32, 40, 64])
    )


def _generate_hard_negative(rng: Random, words: list[str]) -> tuple[str, str]:
    """Generate a (key name, value) pair for a placeholder, identifier, digest or example token."""
    name = rng.choice(_SECRET_NAMES)
    draw = rng.random()
    if draw < 0.2:
        return name, rng.choice(_PLACEHOLDERS).format(name, name.upper())
    if draw < 0.5:
        parts = rng.choices(words, k=rng.randint(1, 5)) + rng.choice(
            [[], ["2"], ["2024"]]
        )
        apply_case = rng.choice([str.lower, str.lower, str.upper, str.capitalize])
        return rng.choice(["", name]), rng.choice(["", *"_-/."]).join(
            map(apply_case, parts)
        )
    if draw < 0.58:
        prefix, _, length = rng.choice(_TOKEN_FORMS)
        filler = rng.choice(["X", "x", "0", "EXAMPLE", "1234567890"])
        return rng.choice(["", name]), prefix + (filler * length)[:length]
    if draw < 0.68:
        return rng.choice(["", *_NON_SECRET_NAMES]), str(
            uuid.UUID(int=rng.getrandbits(128))
        )
    if draw < 0.76:
        return "", _random_string(rng, _HEX, rng.choice([32, 40, 64]))
    alphabet = rng.choice([_HEX, _HEX, _BASE64])
    return rng.choice(_NON_SECRET_NAMES), _random_string(
        rng, alphabet, rng.choice([32, 40, 64, 88])
    )


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
