"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="postingkit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postingkit-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


POSTING_SCHEMA = (
    "job_category string, agency string, business_title string, posting_date string, post_until string, "
    "salary_range_from bigint, salary_range_to bigint, minimum_qual_requirements string, "
    "preferred_skills string, work_location string"
)


@pytest.fixture
def base_postings(spark):
    """Five postings made up for the tests.

    They hold a missing category, a location outside the city, a half-dollar midpoint, and
    postings on the first day of the last 24 months and on the day before.
    """
    rows = [
        ("Engineering", "Transit", "Bridge Inspector", "2021-05-04", None, 70000, 90001,
         "A master's degree", "AutoCAD, welding", "Queens Plaza"),
        ("Engineering", "Transit", "Signal Planner", "2024-02-10", "2024-03-01", 60000, 64000,
         "Bachelor's in any field", "AutoCAD/GIS", "Albany"),
        ("Engineering", "Parks", "Arborist", "2023-07-01", None, 50000, 50000,
         "High school diploma", "welding | climbing", "Bronx Zoo"),
        ("Legal", "Parks", "Counsel", "2022-02-10", None, 100000, 140000, "PhD", "negotiation", "Brooklyn"),
        (None, "Parks", "Clerk", "2022-02-09", None, 30000, 34000, None, None, None),
    ]
    return spark.createDataFrame(rows, POSTING_SCHEMA)
