"""Landed responses, their records and typed values, one document at a time."""

import json
import pandas as pd

PATHS = {2: "results", 3: "data", 4: "data.orders", 5: "payload.readings", 7: "items"}


def landed(folder):
    return pd.read_parquet(f"{folder}/api_responses.parquet").drop_duplicates("response_id")
