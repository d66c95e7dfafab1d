"""From raw documents to a training mix: filter, deduplicate, decontaminate and reweight.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
returns the retained documents. Each stage's output is written to Parquet, so no stage is computed
twice and losing an executor reruns only that executor's tasks.

Nulls, duplicate rows and extra columns are handled as documented by each stage's operator, and
empty input produces empty output. The first stage drops documents with null or empty text.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barloom.llm.decontamination import drop_leaks
from barloom.llm.mixing import mix_documents
from barloom.llm.near_duplicates import drop_near_duplicates
from barloom.llm.quality import train_quality
from barloom.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    training_labels,
)
from barloom.llm.tables import BENCHMARK, DOCUMENTS
from barloom.llm.toxicity import train_toxicity
from barloom.session import create_session
from barloom.sources.workspace import new_run_path

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a compression classifier trained on labelled raw data."""
    _use_small_batches(spark)
    model = train_quality(DOCUMENTS.read(spark, sf_dir), training_labels(spark, sf_dir))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a recurrent network trained on labelled raw data."""
    _use_small_batches(spark)
    model = train_toxicity(
        DOCUMENTS.read(spark, sf_dir), training_labels(spark, sf_dir)
    )
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of 5-word shingles)."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item or a paraphrase of one."""
    _use_small_batches(spark)
    return drop_leaks(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, returning one row per copy."""
    mixed_df = mix_documents(docs, SOURCE_WEIGHTS)
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage writes to a new directory, ``<output_dir>/<stage name>``. ``output_dir`` defaults to
    a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_run_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    A task holds several copies of its batch, all of them outside the executor's heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    run(create_session(), args.data, args.output)
