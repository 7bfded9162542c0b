"""Jobs over landed records against the same rules applied record by record."""

import datetime as dt
import json
import math
import pandas as pd
import pytest
from landed import data_dir
from plain import  landed

from restweave.plans import requests

SPECS = (1, 2, 3, 4, 5, 6, 7)


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def page(r):
    return None if pd.isna(r.page) else int(r.page)


def kind(value):
    names = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}
    return names[type(value)]


def test_parse_bodies(spark, folder):
    def of(body):
        if body is None:
            return "null", None
        pairs = []
        try:
            doc = json.loads(body, object_pairs_hook=lambda p: pairs.append(len(p) > len(dict(p))) or dict(p))
        except ValueError:
            return ("invalid" if body else "empty"), None
        return {"null": "json_null"}.get(kind(doc), kind(doc)), any(pairs)

    want = {r.response_id: of(r.body) for r in landed(folder).itertuples()}
    assert {r.response_id: (r.kind, r.dup_keys) for r in requests.parse_bodies(spark, folder).collect()} == want
