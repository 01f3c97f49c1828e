"""Corpus pipeline: drop toxic, duplicate and contaminated documents, redact secrets, tokenize.

Each stage takes ``(spark, docs, sf_dir)``: the previous stage's output and the directory of the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.

Every stage evaluates a row by its own text, so ids may be null or non-unique. Null and empty texts
count as clean and as duplicates of each other. The second stage deduplicates identical rows; the
other stages treat all copies the same way. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from matchlake.files import Folder
from matchlake.llm.corpus import read_corpus
from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.queries import load_tokenizer, train_toxicity_model
from matchlake.llm.secret_scan import redact_secrets
from matchlake.llm.simhash import drop_near_duplicates
from matchlake.llm.tokenization import encode_documents
from matchlake.llm.toxicity import drop_toxic
from matchlake.session import build_session
from matchlake.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and their labels, then drop those it flags."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except copied examples, and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens`` and ``ids``."""
    encoded_df = encode_documents(docs, load_tokenizer())
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Each output is published atomically as ``<name>.parquet`` in ``out_dir`` or a temporary
    directory. Stages whose output already exists are skipped, so a failed run can be resumed. Use
    a different output directory for different input.
    """
    output_folder = Folder(spark, resolve_output_folder(spark, out_dir))
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not output_folder.contains(table_name := f"{name}.parquet"):
            staging_name = output_folder.draft_name()
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_folder.path}/{staging_name}"
            )
            output_folder.publish(staging_name, table_name)
        docs = read_corpus(spark, output_folder.path, name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the table of each stage"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    run(spark, args.data, args.out)
    for name, _ in STAGES:
        print(name, read_corpus(spark, args.out, name).count())


if __name__ == "__main__":
    main()
