"""Command line for the whole crawl job (for ``spark-submit`` or ``python -m crawlens``).

    python -m crawlens PREFIX [PARTITIONS] [CRAWL_DIR] [TAGGER] [CHECKPOINT_DIR]

``CRAWL_DIR``, ``TAGGER`` and ``CHECKPOINT_DIR`` are relative to ``PREFIX``
unless absolute.  ``TAGGER`` is either a gazetteer (Parquet with ``phrase``
and ``entity_type``) or a folder of learned tagger weights.  Outputs go
directly under ``PREFIX``: ``count-per-site<ts>``, ``predictions<ts>``,
``training-error<ts>`` and ``rejected<ts>`` (input that gave no mentions, by
reason), with one shared epoch-seconds suffix.  The training MSE is also printed.  Extracted
mentions are kept under ``CHECKPOINT_DIR``, and a run over the same crawl folder
with the same tagger starts from them.  Any
error ends the run with a non-zero exit status.
"""

from __future__ import annotations

import argparse
import hashlib
import sys

from pyspark.sql import functions as F

from crawlens.plans.pipeline import crawl_job
from crawlens.schemas import GAZETTEER
from crawlens.session import build_session, epoch_seconds, path_exists
from crawlens.sources.warc import list_archives


def _under(prefix: str, path: str) -> str:
    if "://" in path or path.startswith("/"):
        return path
    return f"{prefix.rstrip('/')}/{path}"


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="crawlens", description=__doc__.split("\n\n")[0])
    p.add_argument("prefix", help="output prefix; relative paths are resolved against it")
    p.add_argument("partitions", nargs="?", type=int, default=8, help="tasks that share the pages of each archive")
    p.add_argument("crawl_dir", nargs="?", default="crawl/", help="folder of CC* archives")
    p.add_argument("tagger", nargs="?", default="gazetteer.parquet", help="gazetteer table or tagger weights")
    p.add_argument("checkpoint_dir", nargs="?", default="checkpoint/", help="where mentions are stored")
    p.add_argument("--clusters", default=None, help="word-cluster lexicon for a learned tagger")
    return p.parse_args(argv)


def main(argv: list[str] | None = None, spark=None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = spark or build_session(app_name="crawlens-job")
    ts = epoch_seconds()
    tagger = _under(args.prefix, args.tagger)
    weights = path_exists(spark, f"{tagger}/metadata")
    gazetteer = None if weights else spark.read.schema(GAZETTEER).parquet(tagger)
    clusters = spark.read.parquet(_under(args.prefix, args.clusters)) if args.clusters else None
    # The same archives and tagger find their mentions again after a stop.
    crawl = _under(args.prefix, args.crawl_dir)
    archives = list_archives(spark, crawl).agg(F.count("path"), F.sum("length")).first()
    inputs = "\n".join(map(str, [crawl.rstrip("/"), *archives, tagger.rstrip("/"), args.clusters]))
    name = hashlib.sha256(inputs.encode()).hexdigest()[:16]
    checkpoint = f"{_under(args.prefix, args.checkpoint_dir).rstrip('/')}/mentions-{name}"
    result = crawl_job(spark, [crawl], gazetteer, args.prefix, checkpoint,
                       partitions=args.partitions, ts=ts,
                       tagger_path=tagger if weights else None, clusters=clusters)
    print(f"Mean squared error = {result.mse} over {result.pairs} pairs")
    print(f"counts: {result.counts_path}")
    print(f"predictions: {result.predictions_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
