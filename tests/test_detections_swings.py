"""Detection, keypoint and swing jobs against DuckDB (sf0.01 and the odd-rows copy)."""

import os

import pytest

from cairn.plans import detections as D
from cairn.plans import images as I
from cairn.plans import swings as S
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (D.object_boxes, D.OBJECT_DETECTION_JOB_SQL, ["image_id", "box_index"]),
    (D.face_detection_job, D.FACE_DETECTION_JOB_SQL, ["image_id", "box_index"]),
    (D.detection_counts, D.DETECTION_COUNTS_SQL, ["model", "class_id"]),
    (D.pose_keypoint_job, D.POSE_KEYPOINT_JOB_SQL, ["image_id", "part"]),
    (D.pose_limbs, D.POSE_LIMBS_SQL, ["image_id", "limb"]),
    (S.distinct_values, S.DISTINCT_VALUES_SQL, ["field"]),
    (S.swing_tempo_job, S.SWING_TEMPO_JOB_SQL, ["player", "club"]),
    (S.swing_folds_job, S.SWING_FOLDS_JOB_SQL, ["fold", "id"]),
    (I.class_balance, I.CLASS_BALANCE_SQL, ["classname"]),
    (I.image_dimensions, I.IMAGE_DIMENSIONS_SQL, ["rank"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    base = os.path.join(data_root(), folder)
    assert_matches_sql(query(spark, base), base, sql, key)
