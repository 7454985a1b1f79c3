"""The cleaning job and the tables it produces.

``clean_inventory_job`` reads the raw export with its declared schema,
profiles it, cleans every row and writes the clean table, a holdout with and
without the label, the training remainder and a cleaning audit. Each written
table is read back by the next step, so no step recomputes the raw cleaning.
The other functions here run one step of that job over a root folder of
tables and return its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.operators import profiling
from shelfcast.operators.cleaning import clean_inventory
from shelfcast.operators.splits import (assign_fold, assign_split, holdout_sample,
                                        holdout_unlabelled, label_quarantine,
                                        labelled_rows, training_remainder)
from shelfcast.plans.workspace import run_dir, write_table
from shelfcast.sources import read_csv, read_table, write_csv


def raw_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inventory_raw")


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean table computed from the raw export (a projection, not written)."""
    return clean_inventory(raw_table(spark, root))


def prepare_training(spark: SparkSession, root: str, out: str,
                     raw: DataFrame | None = None, with_split: bool = False) -> dict[str, DataFrame]:
    """Write the clean table, the holdout with and without label and the
    training remainder, maybe with each row's ``split``, under ``out``; returns them read back."""
    raw = raw if raw is not None else raw_table(spark, root)
    clean = write_table(clean_inventory(raw), f"{out}/clean")
    holdout = write_table(holdout_sample(clean), f"{out}/holdout")
    training = training_remainder(clean, holdout)
    if with_split:
        training = assign_split(training, on=schemas.CLEAN_COLUMNS)
    return {
        "clean": clean,
        "holdout": holdout,
        "holdout_unlabelled": write_table(holdout_unlabelled(holdout),
                                          f"{out}/holdout_unlabelled"),
        "training": write_table(training, f"{out}/training"),
    }


def run_clean_job(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """All steps of the cleaning job, writing under ``out``; returns the tables."""
    raw = raw_table(spark, root)
    tables = {
        "overview": write_table(profiling.table_overview(raw), f"{out}/profile/overview"),
        "distinct_values": write_table(profiling.distinct_values(raw),
                                       f"{out}/profile/distinct_values"),
        "missing": write_table(profiling.missing_summary(raw), f"{out}/profile/missing"),
    }
    tables.update(prepare_training(spark, root, out, raw))
    tables["audit"] = write_table(profiling.cleaning_audit(raw, tables["clean"]), f"{out}/audit")
    return tables


def clean_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job over ``root``; returns the written clean table."""
    return run_clean_job(spark, root, run_dir(spark, root, "clean_inventory_job"))["clean"]


def _holdout_tables(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame, str]:
    out = run_dir(spark, root, name)
    clean = write_table(clean_table(spark, root), f"{out}/clean")  # read three times below
    holdout = write_table(holdout_sample(clean), f"{out}/holdout")
    return clean, holdout, out


def holdout_table(spark: SparkSession, root: str) -> DataFrame:
    """The written holdout: exactly min(100, n) clean rows, with the label."""
    return _holdout_tables(spark, root, "holdout_sample")[1]


def unlabelled_holdout_table(spark: SparkSession, root: str) -> DataFrame:
    """The written holdout without ``demand_forecast``."""
    _, holdout, out = _holdout_tables(spark, root, "holdout_unlabelled")
    return write_table(holdout_unlabelled(holdout), f"{out}/holdout_unlabelled")


def remainder_table(spark: SparkSession, root: str) -> DataFrame:
    """The written training remainder: clean rows not taken into the holdout."""
    clean, holdout, out = _holdout_tables(spark, root, "training_remainder")
    return write_table(training_remainder(clean, holdout), f"{out}/training")


def split_table(spark: SparkSession, root: str) -> DataFrame:
    """The training remainder with ``split`` (about 25% test)."""
    clean, holdout, out = _holdout_tables(spark, root, "train_test_split")
    training = write_table(training_remainder(clean, holdout), f"{out}/training")
    return assign_split(training, on=schemas.CLEAN_COLUMNS)


def fold_table(spark: SparkSession, root: str) -> DataFrame:
    """Train rows of the split with a cross-validation ``fold`` in 0..4."""
    split = split_table(spark, root)
    train = split.where(split.split == "train").drop("split")
    return assign_fold(train, on=schemas.CLEAN_COLUMNS)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the label quarantine and the labelled training input; return the former."""
    out = run_dir(spark, root, "label_quarantine")
    clean = write_table(clean_table(spark, root), f"{out}/clean")
    write_table(labelled_rows(clean), f"{out}/labelled")
    return write_table(label_quarantine(clean), f"{out}/quarantine")


def csv_roundtrip_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean table as a headed CSV folder and read it back by schema."""
    path = run_dir(spark, root, "csv_export_roundtrip", "clean_csv")
    write_csv(clean_table(spark, root), path)
    return read_csv(spark, path, schemas.CLEAN_SCHEMA)
