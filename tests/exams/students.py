from types import SimpleNamespace

from foldwise.exams.tables import CATEGORICAL, NUMERICAL, SCORE_COLUMN
from tests import brute_force
from tests.support import read


def load_students(data_dir):
    """Load the train and test tables into pandas, with reference features, folds and baseline."""
    train = read(data_dir, "exam_train")
    test = read(data_dir, "exam_test")
    encoder = brute_force.Encoder(train, NUMERICAL, CATEGORICAL)
    x = encoder(train)
    y = train[SCORE_COLUMN].to_numpy()
    baseline = brute_force.least_squares(x, y)
    return SimpleNamespace(
        train=train,
        test=test,
        encode=encoder,
        x=x,
        y=y,
        folds=brute_force.assign_folds(train.id),
        baseline=baseline,
        score=lambda pdf: brute_force.predict(baseline, encoder(pdf)),
    )
