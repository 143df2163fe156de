"""Turn a documents table into training data: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes what its predecessor kept, written as Parquet and read back.  All but the
last return the columns of the documents table.  They decide row by row, also where ids are
null or repeated.  Further columns pass through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.decontamination import find_benchmark_items
from pitchside.llm.mixture import mix_sources
from pitchside.llm.near_duplicates import group_near_duplicates
from pitchside.llm.quality_rules import judge_documents
from pitchside.llm.tables import documents, saved
from pitchside.llm.token_files import read_token_ids, tokenizer_spec, write_token_ids


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as a column has that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that only exact copies of a row share, and its name.  Keys sort by id, null last."""
    content = [x for c in docs.columns for x in (F.col(c), F.col(c).isNull())]
    key = _free_name(docs, "row_key")
    return docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*content).alias("content"))), key


def keep_ordinary(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows, key = _keyed(docs)
    rejected = judge_documents(rows, doc_id=key).where("not kept").select(key)
    return rows.join(rejected, key, "left_anti").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of near-duplicates; exact copies of a row become one."""
    rows, key = _keyed(docs)
    groups = group_near_duplicates(rows, doc_id=key)
    kept = rows.join(groups.where(F.col(key) == F.col("group")).select(key), key, "left_semi")
    repeated = groups.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    whole = F.struct(*(F.col(c) for c in docs.columns))
    single = kept.join(repeated, key, "left_semi").groupBy(key).agg(F.max(whole).alias("row")).select("row.*")
    return kept.join(repeated, key, "left_anti").select(*docs.columns).unionAll(single)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    rows, key = _keyed(docs)
    leaks = find_benchmark_items(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), doc_id=key).select(key)
    return rows.join(leaks, key, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mixture takes them."""
    rows, key = _keyed(docs)
    times, copy = _free_name(docs, "times"), _free_name(docs, "copy")
    mixed = mix_sources(rows, doc_id=key).where("copies > 0").select(key, F.col("copies").alias(times))
    return rows.join(mixed, key).withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token-id files of the documents, read back: place, length and checksum of each."""
    spec = tokenizer_spec()
    read = read_token_ids(write_token_ids(docs, spec), spec)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", keep_ordinary),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
