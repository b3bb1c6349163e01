"""Reports of ledger lines for accountants and auditors to review."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import links, postings
from closebook.operators.facts import apply_sign_convention
from closebook.plans._inputs import (
    read_actuals,
    read_ledger_and_chart,
    read_lines,
    read_mapped_lines,
)
from closebook.sources.inputs import read_input


def unassigned_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely cost center of each unassigned line from the other lines in its document."""
    return postings.trace_unassigned(read_input(spark, data_dir, "gl_raw"))


def swapped_date_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose posting date probably has the day and month swapped."""
    return postings.find_swapped_dates(read_input(spark, data_dir, "gl_raw"))


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that were posted again within a week, excluding exact duplicates."""
    return postings.double_postings(read_lines(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match credits on cost accounts to the postings they reverse, and flag cross-period reversals."""
    return postings.match_reversals(read_mapped_lines(spark, data_dir))


def missing_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring costs that were not booked in a month, and suggest an amount to accrue."""
    return postings.missing_accruals(read_actuals(spark, data_dir))


def late_posting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each month's P&L since the period was locked."""
    return postings.late_posting_impact(
        apply_sign_convention(read_mapped_lines(spark, data_dir))
    )


def posting_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with unusually large amounts for their cost center and account."""
    return postings.posting_outliers(read_lines(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary-unit sample with 100 selection points per month."""
    return postings.monetary_unit_sample(read_lines(spark, data_dir))


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each correcting journal document to the root document of its correction chain."""
    return links.resolve_correction_chains(read_input(spark, data_dir, "gl_raw"))


def account_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled account names with their likely match in the chart of accounts."""
    return links.cluster_account_names(*read_ledger_and_chart(spark, data_dir))
