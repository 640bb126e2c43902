import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows(rs):
    """Rows as sorted tuples with floats rounded, so Spark and DuckDB results compare."""
    return sorted((tuple(norm(v) for v in r) for r in rs), key=repr)


def same(df, con, sql):
    """Assert the DataFrame holds exactly the rows (and column names) of the SQL."""
    res = con.execute(sql)
    want = rows(res.fetchall())
    assert [d[0] for d in res.description] == df.columns
    got = rows(tuple(r) for r in df.collect())
    assert len(got) == len(want)
    assert got == want
