"""Tests for the normalisation rules of each field group."""

import pytest

from flawmill.plans import fields
from flawmill.schemas import IMPACT_COLUMNS
from tests.brute_force.documents import (
    CVSS_METRIC_CODES,
    Document,
    decode,
    get,
    wrap_impacts_in_lists,
    get_published_documents,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "rule"),
    [
        (fields.normalise_record_dates, Document.identity),
        (fields.cvss_score_resolve, Document.score),
        (fields.cvss_metric_overlay, Document.words),
        (fields.ssvc_decide, Document.ssvc),
        (fields.kev_flag, Document.kev),
        (fields.affected_lists, Document.products),
        (fields.cwe_choice, Document.weakness),
    ],
)
def test_normalised_fields_match_reference_implementation(spark, data, job, rule):
    expected = [
        {"file_path": document.path} | wrap_impacts_in_lists(rule(document))
        for document in get_published_documents(data)
    ]
    assert_same_rows(job(spark, data.folder), expected)


def test_every_distinct_vector_is_decoded(spark, data):
    vectors = {
        get(assessment[-1], "vectorString", str)
        for document in get_published_documents(data)
        for assessment in document.all_assessments()
    }
    null_metrics = dict.fromkeys([*CVSS_METRIC_CODES, *IMPACT_COLUMNS])
    expected = [
        {"vector_string": vector} | null_metrics | wrap_impacts_in_lists(decode(vector))
        for vector in vectors
        if vector
    ]
    assert_same_rows(fields.cvss_vector_decode(spark, data.folder), expected)
