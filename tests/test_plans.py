"""Plan checks: the jobs stay in the JVM except for Arrow-batched steps."""

import io
from contextlib import redirect_stdout

import pytest

from tessera.plans import admission, comments, listings, prices
from tests.conftest import data_dir

def _artists(spark):
    return spark.read.parquet(f"{data_dir()}/artists.parquet")


QUERIES = [
           prices.price_moments_by_chunk, prices.price_lines_quarantine,
           listings.listing_null_counts, admission.admission_kfold_assign,
           comments.comment_train_prepare, comments.comment_term_buckets,
           comments.score_roc_auc]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_row_at_a_time_python(spark, query):
    plan = _plan(query(spark, data_dir()))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
