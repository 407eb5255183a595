"""Small tables for the exam application that cover as many edge cases as possible.

All data is synthetic, including the deliberately malformed uploads.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from foldwise.exams.tables import FEATURES

NAN = float("nan")
START_TIME = datetime(2025, 3, 1, 23, 30)
CATEGORIES = {
    "gender": ["female", "male", "Male", " male", ""],
    "course": ["b.sc", "ba", "b\uff0esc", "it's", "back\\slash", "${env:HOME}"],
    "internet_access": ["yes", "no", "NA"],
    "sleep_quality": ["poor", "good", "average", "\U0001f634", "\uffee"],
    "study_method": [
        'cards, "spaced"',
        "tutor\u00e9",
        "tutore\u0301",
        "two\nlines",
        "x" * 3000,
    ],
    "facility_rating": ["only"],
    "exam_difficulty": ["easy", "hard", "`tick`", "hard\t"],
}
FEATURE_FIELDS = [
    (
        name,
        (
            pa.string()
            if name in CATEGORIES
            else pa.int64() if name == "age" else pa.float64()
        ),
    )
    for name in FEATURES
]
TIMESTAMP_TYPE = pa.timestamp("us")


def _make_student(rng, unseen=False):
    row = {name: rng.choice(values) for name, values in CATEGORIES.items()}
    row |= {
        "age": rng.choice([9, 17, 18, 19, 20, 21, 120]),
        "study_hours": rng.choice([rng.uniform(0, 8), 4.0, -1.0, -0.0, 0.0]),
        "class_attendance": (
            5000 + rng.uniform(0, 1) if rng.random() < 0.7 else rng.uniform(0, 100)
        ),
        "sleep_hours": 7.5 + unseen,
        "school_id": (
            7 if rng.random() < 1 / 3 else rng.randrange(-50, 900 + 400 * unseen)
        ),
    }
    if unseen:
        row[rng.choice(list(CATEGORIES))] = rng.choice(["new", "None", "YES"])
    for name, data_type in [*FEATURE_FIELDS, ("school_id", pa.int64())]:
        if rng.random() < 0.08:
            row[name] = rng.choice([None, NAN]) if data_type == pa.float64() else None
    return dict.fromkeys(row) if rng.random() < 0.01 else row


def _make_labelled_student(rng, student_id):
    row = _make_student(rng)
    hours = row["study_hours"] if row["study_hours"] and row["study_hours"] > 0 else 0
    score = 30 + 6 * hours + 9 * (row["internet_access"] == "yes") + rng.gauss(0, 5)
    return row | {
        "id": student_id,
        "exam_score": rng.choice([score] * 30 + [0.0, 100.0, -2.5]),
    }


def _make_uploads():
    header = ",".join(["id", *FEATURES])
    record = "1,20,female,ba,2.5,80,yes,7,good,mixed,only,easy"
    csv_texts = [
        None,
        "",
        "\n\r\n",
        "\ufeff",
        header,
        f"\ufeff\n\n{header}\r\n\r\n{record}\r\n{record}\r\n",
        f"{header},exam_score\n{record},55\n{record},high\n{record},1,2\n{record}\n2\n \n,,,\n",
        f"{header},age,id\n{record},old,x\n",
        f'"id",{header[3:]},"a ""b"", c",\n"+3"," 5.8 ","NA","","5.1E+01",.5,"a,b",5.,"""",n/a\n',
        f"{header}\n9223372036854775807\n9223372036854775808\n1.0\nNA,20\n -4 ,-1e-3\n",
        f'{header}\n1,7d\n2,"4,5"\n3,\u0663\n4,inf\n5,1e\n6,.\n7,0x10\n8,1\u2028\n9,\t1\n10,1f\n',
        header.replace(",", ";") + "\n" + record.replace(",", ";"),
        f"{header.replace('age', 'Age').replace(',course', ', course')}\n{record}",
        ",".join(reversed(FEATURES)) + "\n" + ",".join(reversed(record.split(",")[1:])),
        "flag,gappy,mixed,day,blank\nTRUE,true,true,2025-01-01,\nfalse,,1,2025-01-02,#N/A N/A\n",
    ]
    return [
        {
            "upload_id": 3 * i + offset,
            "uploaded_at": START_TIME,
            "has_target": has_target,
            "csv_text": text,
        }
        for i, text in enumerate(csv_texts)
        for offset, has_target in enumerate([True, False, None])
    ]


def _make_requests(rng):
    rows = []
    for request_id in range(150):
        requested_at = START_TIME + timedelta(hours=12 * rng.randrange(8))
        metadata = {
            "request_id": request_id,
            "id": rng.choice([None, 1, 1, 1, *range(2, 30)]),
            "requested_at": rng.choice([requested_at] * 9 + [None]),
            "queued_at": requested_at
            + timedelta(days=rng.choice([0, 0, 0, 9]) + 40 * (request_id == 7)),
        }
        rows.append(_make_student(rng, unseen=rng.random() < 0.3) | metadata)
    return rows + [rows[0]] * 70 + rng.sample(rows, 10)


def _make_forecasts(rng, students):
    def get_ids_with_score(score):
        return [row["id"] for row in students if row["exam_score"] == score]

    id_pool = [
        None,
        -999_999,
        *[students[0]["id"]] * 300,
        *(row["id"] for row in students),
    ]
    forecasts = [
        (
            rng.choice(["tutor", "tutor", "Tutor", "tutor ", "", None]),
            rng.choice(id_pool),
            value,
        )
        for value in (
            rng.choice([None, NAN, *[rng.uniform(-20, 130)] * 10]) for _ in range(400)
        )
    ]
    forecasts += [
        ("absentees", student_id, 10.0) for student_id in get_ids_with_score(0.0)
    ]
    forecasts += [
        ("perfect", student_id, 100.0) for student_id in get_ids_with_score(100.0)
    ]
    forecasts += [
        ("single", students[1]["id"], 0.1),
        ("stranger", -5_555, 3.0),
        ("mute", 1, NAN),
    ]
    rows = [
        {
            "forecast_id": forecast_id,
            "id": student_id,
            "forecaster": forecaster,
            "forecast_at": rng.choice(
                [None, *[START_TIME + timedelta(hours=rng.randrange(400))] * 9]
            ),
            "forecast": value,
        }
        for forecast_id, (forecaster, student_id, value) in enumerate(forecasts)
    ]
    return rows + rows[:25]


def _make_responses(rng):
    column_specs = {
        "enrolled_on": (pa.date32(), lambda: date(2024, 1, 1 + rng.randrange(28))),
        "has_job": (pa.bool_(), lambda: rng.random() < 0.5),
        "form_year": (pa.int32(), lambda: 2025),
        "siblings": (pa.int16(), lambda: rng.randrange(4)),
        "credits": (pa.int32(), lambda: 60),
        "portal_seconds": (pa.int64(), lambda: 10**7 + rng.randrange(1000)),
        "prior_grade": (
            pa.float64(),
            lambda: rng.choice([NAN, *[rng.uniform(0, 100)] * 9]),
        ),
        "commute_km": (pa.float64(), lambda: rng.lognormvariate(0, 4)),
        "screen_hours": (pa.float32(), lambda: rng.choice([NAN, 0.1, 2.3, 7.7])),
        "fee_paid": (pa.decimal128(10, 2), lambda: Decimal(rng.randrange(10**6)) / 100),
        **{f"q{n:02}": (pa.int8(), lambda: rng.randrange(1, 6)) for n in range(1, 25)},
        "home_region": (
            pa.string(),
            lambda: rng.choice(["st. x", "\uff4f", "\U0001f3dd", "NA"]),
        ),
        "home_language": (pa.string(), lambda: rng.choice(["", "a", "A"])),
        "housing": (pa.string(), lambda: rng.choice(["host, paid", "other `misc`"])),
        "form_variant": (pa.string(), lambda: rng.choice(["long", "short"])),
        "mentor_code": (pa.string(), lambda: f"m{rng.randrange(10**6)}"),
        "remarks": (pa.string(), lambda: "word\n" * 500 + str(rng.randrange(9))),
        "retired_score": (pa.float64(), lambda: NAN),
        "retired_label": (pa.string(), lambda: None),
        "clubs": (pa.list_(pa.string()), lambda: []),
        "device": (pa.struct({"kind": pa.string(), "inches": pa.float64()}), dict),
        "final_grade": (
            pa.float64(),
            lambda: rng.choice([NAN, *[rng.uniform(0, 100)] * 20]),
        ),
    }
    rows = [
        {"response_id": response_id, "submitted_at": START_TIME}
        | {
            name: None if rng.random() < 0.06 else generate()
            for name, (_, generate) in column_specs.items()
        }
        for response_id in range(320)
    ]
    # The only row with a different credits value has a null q01 and a region unique to its fold.
    rows[5] |= {"credits": 61, "q01": None, "home_region": "rare", "final_grade": 50.0}
    fields = [("response_id", pa.int64()), ("submitted_at", TIMESTAMP_TYPE)]
    return rows + rows[10:30], fields + [
        (name, data_type) for name, (data_type, _) in column_specs.items()
    ]


def _make_run_configs():
    fields = [
        ("run_name", pa.string()),
        ("model_type", pa.string()),
        ("alpha", pa.float64()),
        ("impute_strategy", pa.string()),
        ("scale_numerical", pa.bool_()),
        ("cv_folds", pa.int32()),
        ("metric_names", pa.list_(pa.string())),
    ]
    rows = [
        ("", None, None, None, None, None, None),
        ("../free ridge", "ridge", 0.0, "constant", False, 2, ["mae", "r2", "mae"]),
        ("light lasso", "lasso", 0.2, "most_frequent", True, 7, ["rmse"]),
        ("prime", "ridge", 30.0, "mean", False, 11, ["mape"]),
        ("bad: trees", "gbdt", None, None, None, None, None),
        ("bad: blank model", "", None, None, None, None, None),
        ("bad: blank fill", "lr", None, "", None, None, None),
        ("bad: negative", "lr", -1.0, None, None, None, None),
        ("bad: nan", "ridge", NAN, None, None, None, None),
        ("bad: no metric", "lr", None, None, None, None, []),
        ("bad: null metric", "lr", None, None, None, None, ["rmse", None]),
        ("bad: no folds", "lr", None, None, None, 0, None),
        ("bad: empty fold", "lr", None, None, None, 500, None),
        ("bad: endless folds", "lr", None, None, None, 2**31 - 1, None),
    ]
    return [dict(zip(dict(fields), row)) for row in rows], fields


def write_edge_case_tables(output_dir):
    """Write each table as a directory of three Parquet part files."""
    rng = random.Random(7)
    id_field = ("id", pa.int64())
    school_field = ("school_id", pa.int64())
    score_field = ("exam_score", pa.float64())
    train_rows = [
        _make_labelled_student(rng, student_id)
        for student_id in [*range(-3, 700), 2**63 - 1]
    ]
    test_rows = [
        _make_student(rng, rng.random() < 0.4) | {"id": student_id}
        for student_id in range(650, 800)
    ]
    upload_fields = [
        ("upload_id", pa.int64()),
        ("uploaded_at", TIMESTAMP_TYPE),
        ("has_target", pa.bool_()),
    ]
    request_fields = [
        ("request_id", pa.int64()),
        id_field,
        ("requested_at", TIMESTAMP_TYPE),
        ("queued_at", TIMESTAMP_TYPE),
    ]
    forecast_fields = [
        ("forecast_id", pa.int64()),
        id_field,
        ("forecaster", pa.string()),
    ]
    forecast_fields += [("forecast_at", TIMESTAMP_TYPE), ("forecast", pa.float64())]
    tables = {
        "exam_train": (
            train_rows,
            [id_field, *FEATURE_FIELDS, score_field, school_field],
        ),
        "exam_test": (test_rows, [id_field, *FEATURE_FIELDS, school_field]),
        "sample_submission": (
            [{"id": student_id} for student_id in range(651, 803)],
            [id_field, score_field],
        ),
        "csv_uploads": (_make_uploads(), [*upload_fields, ("csv_text", pa.string())]),
        "score_requests": (
            _make_requests(rng),
            [*request_fields, *FEATURE_FIELDS, school_field],
        ),
        "outside_forecasts": (_make_forecasts(rng, train_rows), forecast_fields),
        "survey_responses": _make_responses(rng),
        "run_configs": _make_run_configs(),
    }
    for name, (rows, fields) in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], pa.schema(fields))
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
