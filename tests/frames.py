"""Small helpers to compare result rows in tests."""

import datetime
import decimal
import math


def normalise(rows, places=6):
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, (float, decimal.Decimal)):
                x = float(x)
                x = None if math.isnan(x) else round(x, places)
            vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def ts(text):
    return datetime.datetime.fromisoformat(text)
