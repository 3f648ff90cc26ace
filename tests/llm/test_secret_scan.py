"""Tests for secret detection. All credentials in this file are fake."""

import random
import re
import string
from collections import Counter

import pytest

from riskloom.llm.secret_scan import (
    RANDOM_KIND,
    fit_character_models,
    label_tokens,
    redact_secrets,
    scan_secrets,
)
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import final_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    make_corpus,
    retained_row_counts,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
NOUNS = (
    "account balance buffer client config connection count default error factory handler index "
    "internal length manager message number order payment reader request result server session "
    "stream string table thread update value window writer"
).split()


def brute_force(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def identifier(generator):
    first, *rest = generator.sample(NOUNS, 4)
    return generator.choice(
        [first + "".join(map(str.title, rest)), "_".join([first, *rest])]
    )


def random_string(generator):
    alphabets = string.ascii_letters + string.digits, string.ascii_uppercase + "234567"
    return "".join(
        generator.choices(generator.choice(alphabets), k=generator.randint(20, 44))
    )


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(0)
    samples = [(identifier(rng), False) for _ in range(2000)]
    samples += [(random_string(rng), True) for _ in range(200)]
    samples += [(None, True), ("unlabelled", None), ("", False), ("naïve.name", False)]
    return fit_character_models(
        create_local_dataframe(spark, samples, "token string, is_secret boolean")
    )


def test_known_patterns_match_brute_force(spark, models):
    rng = random.Random(1)
    fragments = ["PassWord", "token", "api_key", "ſecret", "secret"]
    fragments += ["=", ": ", " ", '"', "'", "\n", "🙂é"]
    fragments += ["AKIA", "MADEUP234567", "0123456789abcdef", "abc", "x.y-z/+"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts.append(" é ".join(["token=madeup-value"] * 3000))
    rows = sorted(scan_secrets(make_corpus(spark, texts), models).collect())
    pattern_spans = [
        [span[:3] for span in row.spans if span.kind != RANDOM_KIND] for row in rows
    ]
    assert pattern_spans == [brute_force(text) for text in texts]
    assert {span[0] for spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_distinguishes_unseen_random_strings_from_identifiers(spark, models):
    rng = random.Random(2)
    tokens = [
        make_token(rng)
        for _ in range(200)
        for make_token in (identifier, random_string)
    ]
    rows = scan_secrets(
        make_corpus(spark, (f"ü ({token})" for token in tokens)), models
    ).collect()
    assert len(rows) == 400 and not any(
        row.spans for row in rows if row.doc_id % 2 == 0
    )
    flagged_rows = [row for row in rows if row.spans]
    assert len(flagged_rows) >= 194
    assert all(
        row.spans[0][:3] == (RANDOM_KIND, 3, 3 + len(tokens[row.doc_id]))
        for row in flagged_rows
    )


def test_derives_token_labels_from_corpus(spark):
    text = "passwd=madeupvalue getUserName madeupvalue q7Zx9Lk2Pw HTTP_TIMEOUT"
    docs = make_corpus(spark, [text, None])
    assert row_counts(label_tokens(docs), "token", "is_secret") == {
        ("madeupvalue", True): 1,
        ("getUserName", False): 1,
        ("HTTP_TIMEOUT", False): 1,
    }


def test_redacts_only_secret_values(spark, models):
    text = f'é token = "{"0123abcd" * 5}" and Zq8Xw2Kv7Jp4Yh9Bn3Mc, 4000123412341234'
    redacted = redact_secrets(make_corpus(spark, [text]), models).first().text
    assert redacted == 'é token = "[SECRET]" and [SECRET], 4000123412341234'


def test_scans_edge_case_rows_without_python_udfs_or_shuffle(odd):
    models = fit_character_models(label_tokens(odd))
    scanned_df = scan_secrets(odd, models)
    actual = Counter((row.doc_id, len(row.spans)) for row in scanned_df.collect())
    assert actual == Counter((row[0], 0) for row in EDGE_CASE_ROWS)
    assert not any(
        node in final_plan(scanned_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert retained_row_counts(redact_secrets(odd, models), odd) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )


def test_empty_training_set_produces_zero_log_ratios(nothing):
    models = fit_character_models(label_tokens(nothing))
    assert abs(models.log_ratios).max() < 1e-12
    assert scan_secrets(nothing, models).collect() == []


def test_reports_each_digest_once_in_large_document(spark, models):
    rng = random.Random(7)
    digests = [rng.randbytes(20).hex() for _ in range(30_000)]
    text = "\n".join(
        [*digests, "Zq8Xv2Lm9Kp4Rt7Wn3Yb6Jc5", f"token=a.{random_string(rng)}.b"]
    )
    spans = scan_secrets(make_corpus(spark, [text]), models).first().spans
    assert [span.kind for span in spans] == ["hex"] * len(digests) + [
        RANDOM_KIND,
        "assign",
    ]
