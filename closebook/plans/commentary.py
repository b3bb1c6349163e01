"""Plans that draft, verify and release the commentary on reported figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.jobs.close import COMMENTARY_INPUTS
from closebook.operators import commentary, drafting
from closebook.operators.claims import check_claims
from closebook.operators.payloads import build_regional_payloads
from closebook.plans._inputs import read_cost_centers, read_effects, read_fact
from closebook.scaling.scratch import materialize
from closebook.sources.inputs import read_glossary, read_input, read_inputs
from closebook.sources.payloads import parse_payloads
from closebook.sources.store import open_store


def commentary_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numbers quoted in each commentary, excluding store codes, dates and years."""
    return commentary.extract_numbers(
        read_input(spark, data_dir, "commentaries").select("doc_id", "text")
    )


def payload_allowed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbers that a commentary is allowed to quote for each payload."""
    return commentary.explode_allowed_values(
        read_input(spark, data_dir, "payload_files")
    )


def commentary_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each commentary quotes only numbers from its payload, and list any unsupported ones."""
    results = commentary.verify_commentaries(
        *read_inputs(spark, data_dir, *COMMENTARY_INPUTS)
    )
    return results.select(
        "doc_id", "payload_id", "payload_found", "numbers_found", "suspects", "passed"
    )


def unsupported_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each number that fails verification, with the nearest allowed value and the likely cause."""
    return commentary.unsupported_numbers(
        *read_inputs(spark, data_dir, *COMMENTARY_INPUTS)
    )


def _run_claim_check(spark: SparkSession, data_dir: str, texts: str) -> DataFrame:
    docs, files = read_inputs(spark, data_dir, texts, "payload_files")
    payloads = parse_payloads(
        files.withColumn("allowed", commentary.extract_allowed_values(col("content")))
    )
    return check_claims(docs, payloads, read_glossary(spark, data_dir))


def commentary_claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the value, metric, store and direction of each number quoted in a commentary."""
    return _run_claim_check(spark, data_dir, "commentaries")


def review_note_claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the value, metric, store and direction of each number quoted in analysts' review notes."""
    return _run_claim_check(spark, data_dir, "review_notes")


def commentary_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one selected draft per payload for the reporting pack, overwriting the previous release."""
    release = commentary.release_commentaries(
        *read_inputs(spark, data_dir, *COMMENTARY_INPUTS)
    )
    return open_store(spark, output_dir).write("released_commentary", release)


def commentary_from_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write a verified template commentary for each region and month as UTF-8 JSON Lines."""
    fact = read_fact(spark, data_dir, warehouse_dir)
    cost_centers = read_cost_centers(spark, data_dir, warehouse_dir)
    payloads = build_regional_payloads(
        fact, read_effects(spark, data_dir), cost_centers
    )
    drafts = drafting.build_template_commentaries(materialize(payloads)).select(
        "period", "region", "text", "figures", "passed"
    )
    return open_store(spark, output_dir).write(
        "regional_commentary", drafts, file_format="json"
    )


def commentary_prompts_and_templates(
    spark: SparkSession, data_dir: str, model: drafting.LanguageModel | None = None
) -> DataFrame:
    """Build a prompt and verified draft per readable payload, using `model`'s draft if it passes, else a template."""
    payloads = materialize(
        parse_payloads(read_input(spark, data_dir, "payload_files"))
    ).filter("readable")
    drafts = drafting.draft_commentaries(payloads, model)
    return drafts.select(
        "payload_id",
        "unit_code",
        "period",
        "prompt",
        "drafted_by",
        "text",
        "figures",
        "passed",
    )
