"""Test detected credential spans against a Python regex reference. All keys, passwords and hosts are fake."""

import random
import re
from hashlib import sha256

from tagcue.llm import jobs
from tagcue.llm.secrets import find_secrets
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, get_physical_plan, rows_of

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUP/key" * 4
FAKE_HEX_SECRET = "0123456789abcdef" * 2

BASE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_report(text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind in BASE_RULES),
        sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_strong_spans_match_reference_on_random_credential_fragments(spark, tmp_path):
    fragments = [
        *"token Secret API_KEY paſſword = : ' 🍕 é abc AKIA user https://".split(),
        " ",
        "\n",
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
        FAKE_SECRET_KEY,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)] + [
        None,
        "",
        "secret=token: abcdefg",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = jobs.scan_for_secrets(spark, str(tmp_path))
    assert "Python" not in get_physical_plan(report_df)
    rows = rows_of(report_df)
    assert_same_rows(
        [row[:-1] for row in rows],
        [(i, *reference_report(text)[:-1]) for i, text in enumerate(texts)],
    )
    for doc_id, *_, spans in rows:
        strong_spans = [
            span for span in spans.split(",") if span.split(":")[0] in BASE_RULES
        ]
        assert ",".join(strong_spans) == reference_report(texts[doc_id])[-1]


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(spark):
    texts = ['🍕 Token": "abcdef"', "password=abcde", f"secret={FAKE_HEX_SECRET}"]
    rows = find_secrets(documents(spark, list(enumerate(texts)))).collect()
    assert {doc_id: [span[:3] for span in spans] for doc_id, spans in rows} == {
        0: [("assign", 2, 17)],
        1: [],
        2: [("assign", 0, 39), ("hex", 7, 39)],
    }


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "see https://docs.example/start, user: ann": [],
        f"pwd=abc {FAKE_SECRET_KEY}": [],
        f"🍕 {FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY, True),
            ("key", FAKE_SECRET_KEY, True),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY, False)
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY, True),
            ("key", FAKE_SECRET_KEY, True),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY}": [
            ("access", FAKE_ACCESS_KEY, False)
        ],
        "[a]\nuser = ann\n[b]\npwd = x1!\nhost: a.example:9": [
            ("pass", "x1!", True),
            ("host", "a.example:9", True),
        ],
        "sql://ann:s3cr@db.example/main": [
            ("userinfo", "s3cr", True),
            ("url", "db.example", True),
        ],
        "login=ann password=abcdefgh": [
            ("user", "ann", True),
            ("assign", "password=abcdefgh", True),
        ],
    }
    texts = list(cases)
    actual = {
        texts[doc_id]: [
            (span.kind, texts[doc_id][span.start : span.end], span.linked)
            for span in spans
        ]
        for doc_id, spans in find_secrets(
            documents(spark, list(enumerate(texts)))
        ).collect()
    }
    assert actual == cases


def test_document_with_many_credentials(spark):
    [(_, spans)] = rows_of(
        find_secrets(
            documents(spark, [(1, f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}\n" * 10_000)])
        )
    )
    assert len(spans) == 20_000 and spans[-1]["end"] == 62 * 10_000 - 1


def test_edge_case_documents(spark, odd_documents):
    duplicates_df = documents(
        spark, [(None, FAKE_HEX_SECRET), (6, FAKE_HEX_SECRET), (6, FAKE_HEX_SECRET)]
    )
    rows = rows_of(
        find_secrets(odd_documents.unionByName(duplicates_df, allowMissingColumns=True))
    )
    expected = [(doc_id, int(doc_id == 9)) for doc_id, *_ in EDGE_CASE_DOCUMENTS] + [
        (None, 1),
        (6, 1),
        (6, 1),
    ]
    assert_same_rows([(doc_id, len(spans)) for doc_id, spans in rows], expected)


def test_empty_input(no_documents):
    assert rows_of(find_secrets(no_documents)) == []
