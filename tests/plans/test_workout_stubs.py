import json

from pyspark.sql import functions as F

from dayloom.functions import json_text
from dayloom.plans.workouts.documents import MIN_LEAF_FIELDS, is_full_document
from tests.support import evaluate


def test_full_leaf_count_is_used_only_for_potential_stubs(spark, monkeypatch):
    field_counts = (MIN_LEAF_FIELDS - 1, MIN_LEAF_FIELDS)
    bodies = [json.dumps(dict.fromkeys(range(count), 1)) for count in field_counts]
    assert evaluate(spark, is_full_document, bodies) == [False, True]
    monkeypatch.setattr(json_text, "leaf_count", lambda text: F.lit(None).cast("int"))
    assert evaluate(spark, is_full_document, bodies) == [None, True]
