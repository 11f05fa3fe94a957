"""User function surfaces: vectorised scalar functions and table functions.

Built-in expressions come first; these are for logic they cannot state.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf


def vectorised(return_type: str):
    """Decorate a ``pandas.Series -> pandas.Series`` function as an Arrow-batched UDF."""
    return F.pandas_udf(return_type)


@udtf(returnType="position: int, token: string")
class Tokens:
    """Table function: one row per token of a line, with constructor-free parameters.

    ``SELECT * FROM lines, LATERAL tokens(value, ' ')`` or
    ``lines.lateralJoin(Tokens(F.col("value").outer(), F.lit(" ")))``.
    Trailing empty pieces are dropped, others kept.
    """

    def eval(self, line: str, separator: str = " "):
        if line is None:
            return
        pieces = re.split(re.escape(separator), line)
        while pieces and pieces[-1] == "" and len(pieces) > 1:
            pieces.pop()
        if len(pieces) == 1 and pieces[0] == "" and line != "":
            return
        for i, p in enumerate(pieces):
            yield i, p


def url_depth(urls: pd.Series) -> pd.Series:
    """Example vectorised function: number of path segments of each URL."""
    return urls.str.split("?").str[0].str.strip("/").str.split("/").str.len().where(urls.notna())
