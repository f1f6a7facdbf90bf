"""Small hand-made tables for operator tests (all rows are invented for the tests)."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from retentio.sources.tables import SCHEMAS


def _arrow_type(t):
    name = t.simpleString()
    return {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}[name]


def write_tables(folder: str, tables: dict[str, list[dict]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in SCHEMAS[name].fields])
        pdf = pd.DataFrame(rows, columns=[f.name for f in SCHEMAS[name].fields])
        pq.write_table(pa.Table.from_pandas(pdf, schema=schema, preserve_index=False),
                       os.path.join(folder, f"{name}.parquet"))
    return folder


def five_learners(folder: str) -> str:
    """One course run, assignments due on days 20 and 60 and an undated exam, five learners."""
    run = {"code_module": "AAA", "code_presentation": "2014J"}

    def info(sid, result, imd="20-30%"):
        return {**run, "id_student": sid, "gender": "F", "region": "North",
                "highest_education": "A Level or Equivalent", "imd_band": imd, "age_band": "0-35",
                "num_of_prev_attempts": 0, "studied_credits": 60, "disability": "N", "final_result": result}

    clicks = [(1, -5, 11, 3), (1, 0, 11, 4), (1, 2, 12, 6), (1, 25, 11, 2), (5, 40, 11, 5)]
    return write_tables(folder, {
        "courses": [{**run, "module_presentation_length": 260}],
        "assessments": [{**run, "id_assessment": 101, "assessment_type": "TMA", "date": 20, "weight": 20.0},
                        {**run, "id_assessment": 102, "assessment_type": "TMA", "date": 60, "weight": 20.0},
                        {**run, "id_assessment": 103, "assessment_type": "Exam", "date": None, "weight": 60.0}],
        "vle": [{"id_site": 11, **run, "activity_type": "homepage", "week_from": None, "week_to": None},
                {"id_site": 12, **run, "activity_type": "resource", "week_from": None, "week_to": None}],
        "student_info": [info(1, "Pass"), info(2, "Withdrawn", "10-20"), info(3, "Withdrawn"),
                         info(4, "Withdrawn"), info(5, "Fail", "?")],
        "student_registration": [{**run, "id_student": 1, "date_registration": -20, "date_unregistration": None},
                                 {**run, "id_student": 2, "date_registration": -10, "date_unregistration": 10},
                                 {**run, "id_student": 3, "date_registration": -5, "date_unregistration": 60},
                                 {**run, "id_student": 4, "date_registration": -3, "date_unregistration": None},
                                 {**run, "id_student": 5, "date_registration": None, "date_unregistration": None}],
        "student_assessment": [{"id_assessment": 101, "id_student": 1, "date_submitted": 18, "is_banked": 0,
                                "score": 78.0},
                               {"id_assessment": 102, "id_student": 1, "date_submitted": 58, "is_banked": 0,
                                "score": 64.0},
                               {"id_assessment": 101, "id_student": 3, "date_submitted": 35, "is_banked": 0,
                                "score": 55.0}],
        "student_vle": [{**run, "id_student": s, "id_site": site, "date": d, "sum_click": c}
                        for s, d, site, c in clicks],
    })
