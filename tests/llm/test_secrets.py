"""The secret scan beside other jobs, and with little or nothing to learn from."""

import random

import pytest
from pyspark.sql import functions as F

from graphvec.llm.secrets import dictionary_share, fit_finding_filter, frequent_words, scan_secrets, secret_candidates
from graphvec.operators.components import connected_components


@pytest.fixture
def table(docs):
    """Credentials made up for the test, and long names built from the words of the other texts."""
    rng = random.Random(8)
    rows = []
    for i in range(80):
        key = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(24))
        rows.append((i, f"value {key} end" if i % 2 else "value customeraccountnumber end", "a"))
    return docs(rows + [(100 + i, "each customer has an account and a number", None) for i in range(5)])


def labelled(table):
    return secret_candidates(table.where("doc_id < 60")).select("doc_id", "at", (F.col("doc_id") % 2 == 1).alias("is_secret"))


def test_words_of_the_texts_tell_names_from_keys(spark, table):
    words = frequent_words(table, 3)
    assert words == {"customer", "account", "value"}
    assert dictionary_share("customeraccountNUMBER", words) == 15 / 21 and dictionary_share("xqzkjw", words) == 0
    # Another job that watches its own progress must not keep the forest from being shipped.
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    assert connected_components(spark.range(3), edges).count() == 3
    found = scan_secrets(table, fit_finding_filter(table, labelled(table))).collect()
    assert {r["doc_id"] for r in found} == {i for i in range(80) if i % 2}


def test_nothing_is_found_where_no_secret_was_taught(docs, table):
    harmless = labelled(table).withColumn("is_secret", F.lit(False))
    assert scan_secrets(table, fit_finding_filter(table, harmless)).collect() == []
    none = docs([])
    assert scan_secrets(none, fit_finding_filter(none, labelled(none))).collect() == []
    assert scan_secrets(none, fit_finding_filter(table, labelled(table))).collect() == []
