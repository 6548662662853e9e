"""Similar names and nearest places against comparisons of all pairs."""

from __future__ import annotations

import math
import random
import re

import pytest

from placesync.functions.columns import name_trigrams


def trigrams(name):
    words = re.findall(r"[^\W_]+", (name or "").lower())
    return {f"  {w} "[i : i + 3] for w in words for i in range(len(w) + 1)}


def test_name_trigrams(spark):
    names = ["Rio-de Janeiro", "São Paulo", "  ", None, "x", "北京 2", "A.B_c"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for name, got in df.select("name", name_trigrams("name")).collect():
        assert got is None if name is None else got == sorted(trigrams(name))
