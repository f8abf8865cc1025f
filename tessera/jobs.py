"""Command-line entry point: run a named job over a data folder and save its output.

    python -m tessera.jobs --list
    python -m tessera.jobs most_frequent_tag --data /data/tables --out /data/out/tag
    spark-submit --py-files tessera.zip tessera/jobs.py most_frequent_tag --data ... --out ...

Result tables are written as Parquet, except the tag and artist reports,
which are written as headed CSV with values unchanged (leading spaces kept),
and ordered results, which are written in their order.  Jobs with their own
outputs (quarantine, reports, predictions, summary tables) write them under
``--out``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.plans import admission, artist_catalog, artists, comments, gradient, listings, prices
from tessera.session import build_session, read_table
from tessera.streaming import price_moments as price_stream
from tessera.sources.sinks import write_result_csv


def _csv(query: Callable[[SparkSession, str], DataFrame], order=None):
    def run(spark: SparkSession, data: str, out: str) -> None:
        write_result_csv(query(spark, data), out, sort_by=order() if order else None)
    return run


def _parquet(query: Callable[[SparkSession, str], DataFrame], order=None):
    def run(spark: SparkSession, data: str, out: str) -> None:
        df = query(spark, data)
        if order:
            df = df.orderBy(*order())
        df.write.mode("overwrite").parquet(out)
    return run


def _price_parse(spark: SparkSession, data: str, out: str) -> None:
    result = prices.run_price_parse(read_table(spark, data, "price_lines"), out)
    print(f"quarantined lines: {result['n_invalid']}")


def _price_report(variance: bool):
    def run(spark: SparkSession, data: str, out: str) -> None:
        prices.run_price_report(read_table(spark, data, "price_lines"), out, variance)
    return run


def _text_prices(spark: SparkSession, data: str, out: str) -> None:
    """``--data`` is a folder of text files holding one integer price per line."""
    prices.run_text_price_report(spark, data, out)


def _summary_upsert(spark: SparkSession, data: str, out: str) -> None:
    """Upsert the chunks found in ``data`` into the summary table at ``out``."""
    table = prices.ChunkSummaryTable(spark, out)
    table.upsert(read_table(spark, data, "price_lines"))
    table.overall().show()


def _admission(spark: SparkSession, data: str, out: str, train: str | None = None,
               test: str | None = None) -> None:
    root = data.rstrip("/") if data else None
    admission.run_predict_job(spark, train or f"{root}/admission_train.parquet",
                              test or f"{root}/admission_test.parquet", out)


def _listing_check(spark: SparkSession, data: str, out: str) -> None:
    """Store the check, then fail the run if any listing has no price."""
    result = listings.listing_price_check(spark, data)
    result.write.mode("overwrite").parquet(out)
    listings.assert_price_check(spark.read.parquet(out))


def _load_artists(spark: SparkSession, data: str, out: str, table: str = "artists") -> None:
    artist_catalog.load_files_into_table(spark, read_table(spark, data, "artist_lines"),
                                         table, out)


def _load_artist_exports(spark: SparkSession, data: str, out: str,
                         table: str = "artists") -> None:
    """``--data`` is a folder of raw comma-delimited export files."""
    artist_catalog.load_export_files(spark, data, table, out)


def _price_stream(spark: SparkSession, data: str, out: str) -> None:
    """``--data`` is the landing folder of price-line Parquet files; state lives under ``--out``.

    Processes every file that has landed since the last run, then stops.
    """
    paths = price_stream.StreamPaths(landing=data, result=f"{out}/result",
                                     quarantine=f"{out}/quarantine",
                                     checkpoint=f"{out}/checkpoint")
    price_stream.run_available(spark, paths)
    price_stream.result(spark, paths).show()


def _on_artists(op: Callable[[DataFrame], DataFrame]):
    def query(spark: SparkSession, data: str) -> DataFrame:
        return op(read_table(spark, data, "artists"))
    return query


JOBS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "most_scrobbled_artists": _csv(_on_artists(artists.most_scrobbled)),
    "most_frequent_tag": _csv(_on_artists(lambda a: artists.top_tags(a, 1).select("tag", "cnt"))),
    "top_ten_tags": _csv(artists.top_ten_tags, lambda: [F.col("rank")]),
    "top_artists_in_top_tags": _csv(_on_artists(artists.top_artists_among_top_tags)),
    "countries_of_top_artists": _csv(
        _on_artists(artists.countries_of_top),
        lambda: [F.col("cnt").desc(), F.col("country_lastfm").asc()]),
    "artists_by_scrobbles": _parquet(
        _on_artists(artists.scrobble_ranking), lambda: [F.col("position"), F.col("mbid")]),
    "tag_counts": _parquet(artists.tag_counts),
    "country_artist_counts": _parquet(artists.country_artist_counts),
    "load_artist_table": _load_artists,
    "load_artist_exports": _load_artist_exports,
    "price_moments_stream": _price_stream,
    "price_lines_parse": _price_parse,
    "price_mean_report": _price_report(False),
    "price_variance_report": _price_report(True),
    "price_moments_by_chunk": _parquet(prices.price_moments_by_chunk),
    "price_text_moments": _text_prices,
    "price_summary_upsert": _summary_upsert,
    "listing_price_check": _listing_check,
    "listing_null_counts": _parquet(listings.listing_null_counts),
    "admission_predict_job": _admission,
    "gd_fit": _parquet(gradient.gd_fit),
    "comment_tfidf_auc": _parquet(comments.comment_tfidf_auc),
    "comment_tfidf_size_sweep": _parquet(comments.comment_tfidf_size_sweep),
    "comment_word2vec_auc": _parquet(comments.comment_word2vec_auc),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--train", help="training input location (admission_predict_job, "
                                        "comment_tfidf_auc from CSV)")
    parser.add_argument("--test", help="test input location")
    parser.add_argument("--labels", help="comment_tfidf_auc: test label CSV location")
    parser.add_argument("--table", default="artists",
                        help="catalog table for load_artist_table / load_artist_exports")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job == "admission_predict_job" and args.train and args.test and args.out:
        _admission(build_session(), args.data, args.out, args.train, args.test)
        return
    if args.job == "comment_tfidf_auc" and args.train and args.test and args.labels and args.out:
        spark = build_session()
        result = comments.tfidf_auc_from_csv(spark, args.train, args.test, args.labels)
        result.write.mode("overwrite").parquet(args.out)
        return
    if not (args.data and args.out):
        parser.error("--data and --out are required")
    spark = build_session()
    if args.job in ("load_artist_table", "load_artist_exports"):
        JOBS[args.job](spark, args.data, args.out, table=args.table)
        return
    JOBS[args.job](spark, args.data, args.out)


if __name__ == "__main__":
    main()
