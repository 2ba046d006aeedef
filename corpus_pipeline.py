"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate, then tokenize.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir`` is the directory
containing the documents, labels and benchmark tables. All stages except the last preserve the columns of ``docs``,
including extra columns with any name. Every stage processes text without truncation, treats null text as empty,
passes other nulls through, and returns an empty result for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from fare_engine.llm import inputs
from fare_engine.llm.bpe import ByteLevelBpe
from fare_engine.llm.decontamination import BenchmarkDecontaminator
from fare_engine.llm.frames import scratch_tables, stored
from fare_engine.llm.jaccard.join import drop_near_duplicates
from fare_engine.llm.line_dedup import LineDeduplicator
from fare_engine.llm.quality.classifier import QualityClassifier
from fare_engine.llm.queries import RANK_FILE
from fare_engine.llm.vocabulary import resolve_tokenizer_path
from fare_engine.session import get_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier, using those labelled good as positive training examples.

    If there are no positive examples, all documents are kept. Duplicate rows are kept or dropped together.
    """
    positive_labels = inputs.read_labels(spark, sf_dir).where(col("quality") == 1)
    return QualityClassifier.fit(docs, positive_labels).keep_good(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that occur in many documents and recompute ``n_chars``.

    Documents that lose every line are dropped. Rows sharing a doc_id count as one document but are not deduplicated.
    """
    return (
        LineDeduplicator()
        .drop_boilerplate(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Duplicate rows are collapsed into one. Documents with no words never match another document and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, including their duplicate rows. An empty benchmark drops nothing."""
    return BenchmarkDecontaminator().drop_contaminated(
        docs, inputs.read_benchmark(spark, sf_dir)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, token_ids, n_tokens and whether the round trip is lossless."""
    bpe = ByteLevelBpe(spark, resolve_tokenizer_path(RANK_FILE))
    encoded = docs.select("doc_id", "text", bpe.round_trip("text").alias("tokens"))
    return encoded.select(
        "doc_id",
        col("tokens.ids").alias("token_ids"),
        size("tokens.ids").cast("long").alias("n_tokens"),
        (col("tokens.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "is_lossless"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared directory.

    If ``output`` is set, the final result is written there instead. That path must not already exist.
    """
    docs = inputs.read_documents(spark, sf_dir)
    *earlier_stages, last_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in earlier_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir), output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the table of token ids"
    )
    args = parser.parse_args(argv)
    run(get_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
