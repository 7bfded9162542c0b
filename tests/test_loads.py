"""Loads of all specs in one batch, against each record counted by itself."""

import json
import os
import shutil

import pandas as pd
import pytest
from restweave.plans import loads

TABLES = ("api_responses", "job_specs", "schema_docs")


def report(df):
    return {r.spec_id: tuple(r)[1:] for r in df.collect()}


def test_names_that_differ_in_case_only():
    assert loads.unique_names(["page", "id", "Page", "ID", "id_2"]) == ["page", "id", "Page_2", "ID_2", "id_2_2"]
