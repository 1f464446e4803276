"""Score feature lines from stdin with a linear close model.

Usage: python line_scorer.py INTERCEPT W_OPEN W_HIGH W_LOW W_VOLUME

Each input line is ``[open,high,low,volume]``; each output line is the
estimate rounded half to even to cents, or an empty line when a field is
missing or not a finite number.  Exactly one output line per input line.
"""

from __future__ import annotations

import math
import sys


def score_line(line: str, intercept: float, weights: list[float]) -> str:
    fields = line.strip().strip("[]").split(",")
    if len(fields) != 4:
        return ""
    try:
        values = [float(f) for f in fields]
    except ValueError:
        return ""
    if not all(math.isfinite(v) for v in values):
        return ""
    x = intercept
    for w, v in zip(weights, values):
        x = x + w * v
    return repr(round(x * 100) / 100)


def main(argv: list[str]) -> int:
    intercept, *weights = (float(a) for a in argv[1:6])
    out = sys.stdout
    for line in sys.stdin:
        out.write(score_line(line, intercept, weights) + "\n")
    out.flush()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
