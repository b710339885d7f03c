import math

from clickwise.schema import IMPRESSION_SCHEMA


def impressions(spark, rows):
    """Impressions from dicts; omitted fields are null."""
    names = [f.name for f in IMPRESSION_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], IMPRESSION_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
