"""Tests for secret scanning. All keys and passwords are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest
from meterledger.llm.randomness import ENCODINGS, with_randomness_scores
from tests.llm.samples import corpus, table

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN + "([A-Za-z0-9+/_.=-]+)", 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
TEXT_FRAGMENTS = "Token|ſecret|API_KEY|passwd|=| = |:|'|\"| |\n|🙂|AKIA|X1Y2Z3W4|0123456789ab|x".split(
    "|"
)
NON_SECRETS = [
    "getAccountBalanceForCustomerInRegion2031",
    "AbstractSingletonProxyFactoryBean",
    "the-ten-best-walks-of-2031-reviewed",
    "usr/local/share/applications/editor",
    "0123456789abcdef0123456789abcdef",
    "deadbeefdeadbeefdeadbeefdeadbee5",
    "AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAB4",
    "Donaudampfschifffahrtsgesellschaft",
    "31415926535897932384626433832795",
]
RATE = 0.05

_rng = Random(2)
FUZZ_TEXTS = ["".join(_rng.choices(TEXT_FRAGMENTS, k=300)) for _ in range(40)]
FUZZ_TEXTS += ["é token=abcdef " * 5_000, "token=abcde", ""]
RANDOM_KEYS = [
    "".join(_rng.choices(alphabet, k=length))
    for alphabet in ENCODINGS.values()
    for length in (24, 40, 64)
    for _ in range(10)
]


def brute_force_find_secrets(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_random_token_p_values_are_approximately_uniform(spark):
    rng = Random(19)
    tokens = [
        ("".join(rng.choices(alphabet, k=32)),)
        for alphabet in [*ENCODINGS.values()] * 2000
    ]
    scored_df = with_randomness_scores(table(spark, tokens, token=pa.string()))
    p_values = sorted(p for (p,) in scored_df.select("p_value").dropna().collect())
    assert max(abs(p - rank / len(p_values)) for rank, p in enumerate(p_values)) < 0.03
    assert p_values[len(p_values) // 20] == pytest.approx(0.05, abs=0.01)
