"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th he in er ing tion and ed ly wh".split(),
    "de": "sch ei ung keit ch ver ü ä ß zu".split(),
    "ru": "пр ст но ов ка ни ж ы я ло".split(),
}

# Column names that the operators use for output and intermediate results.
CLASHING_COLUMNS = (
    "key row rank size score count copies node group digest stays spans items n_hit n_words remainder lang_pred "
    "fingerprint n_tokens stratum target part start host path rule verdict matches found_0 priority noise sketch"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark, rows, schema):
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def documents(spark, rows):
    """Create a documents DataFrame from rows of `doc_id, text` and, optionally, `lang, source`."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return table(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys([*CLASHING_COLUMNS, "odd.name"], lit("extra")))


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n", "de", None),
    (4, "12 ... 34", "en", "news"),
    (5, "one", "en", "news"),
    (6, generate_text(6, 60), "en", "news"),
    (6, generate_text(6, 60), "en", "news"),
    (7, generate_text(6, 60), "en", None),
    (8, generate_text(8, 40, "de"), "de", "web"),
    (8, generate_text(9, 50, "de"), "de", "web"),
    (None, generate_text(10, 30), None, "web"),
    (None, None, None, None),
    (-(2**63), "ÉTÉ 🍕 a\xa0b\x00c \U0010ffff", "en", "é"),
    (2**63 - 1, generate_text(11, 120_000), "en", "books"),
    (9, "a" * 30_000, "en", "books"),
]
