"""Jobs that reconcile spelling variants of department and job names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import cleaning, names
from staffline.operators.joins import sized_broadcast
from staffline.session import pin_utc
from staffline.sources import landed


def department_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names that differ only in case, white space or Unicode form."""
    return names.name_variants(landed.landed_departments(spark, data_dir), "department")


def canonical_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department id mapped to the smallest id with the same normal name."""
    return names.canonical_ids(landed.landed_departments(spark, data_dir), "department")


def hires_by_canonical_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly hires per canonical department (ids merged by normal name)."""
    pin_utc(spark)
    hires = cleaning.distinct_hires(landed.landed_hires(spark, data_dir))
    canon = canonical_departments(spark, data_dir).withColumnRenamed("id", "department_id")
    joined = hires.join(sized_broadcast(canon), "department_id")
    return joined.groupBy(
        F.year("datetime").alias("year"), "canonical_id", "canonical_name"
    ).agg(F.count(F.lit(1)).alias("hired"))


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of department and job names whose normal forms are at most one edit apart."""
    depts = landed.landed_departments(spark, data_dir).select(F.col("department").alias("name"))
    jobs = landed.landed_jobs(spark, data_dir).select(F.col("job").alias("name"))
    return names.name_clusters({"department": depts, "job": jobs})
