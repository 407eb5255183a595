from types import SimpleNamespace

import pytest

from foldwise.exams.tables import GRADE_COLUMN, RESPONSE_FEATURES
from tests import brute_force
from tests.exams.students import load_students
from tests.support import read


@pytest.fixture
def students(data_dir):
    return load_students(data_dir)


@pytest.fixture
def responses(data_dir):
    pdf = read(data_dir, "survey_responses")
    labelled = pdf[pdf[GRADE_COLUMN].notna()]
    return SimpleNamespace(
        rows=labelled,
        n_unlabelled=len(pdf) - len(labelled),
        kinds=(RESPONSE_FEATURES[:32], RESPONSE_FEATURES[32:]),
        y=labelled[GRADE_COLUMN].to_numpy(),
        folds=brute_force.assign_folds(labelled.response_id),
    )
