"""Test that corpus jobs return the same results after task failures and lost shuffle output."""

import pytest

import corpus_pipeline
from batchbook.llm import queries
from tests.outages import assert_survives_outages

JOBS = [
    corpus_pipeline.run,
    queries.quality_scores,
    queries.secret_findings,
    queries.source_mix,
    queries.deduplicated_passages,
    queries.pseudonymized_documents,
    queries.nearest_embeddings,
    queries.simhash_groups,
]


@pytest.mark.slow
@pytest.mark.parametrize("job", JOBS)
def test_job_survives_outages(spark, sample_dir, settings, job):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_survives_outages(job, spark, sample_dir)
