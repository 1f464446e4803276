"""Scoring through code the user supplies: a program or a Python model object.

Both run inside Spark tasks over Arrow batches (``mapInPandas`` and an
iterator pandas UDF), so scoring keeps the data's partitioning and never
funnels rows through one process or the driver.
"""

from __future__ import annotations

import subprocess
import sys
import threading
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.bars import FEATURE_COLUMNS, NUMBER_COLUMNS
from quotecast.operators.positions import feature_line
from quotecast.session import ship_code_by_value

BAR_COLUMNS = ["symbol", "bar_ts", *NUMBER_COLUMNS]


class ScorerError(RuntimeError):
    """The outside scorer failed or answered with the wrong number of lines."""


PYTHON_PLACEHOLDER = "{python}"


class LineProgram:
    """A running program that answers every line it is given with one line, sooner or later.

    Its answers are read while lines are written, so neither side waits for the other,
    whether it answers at once or only when its input ends.
    """

    def __init__(self, command: list[str], timeout_seconds: float):
        self._process = subprocess.Popen(
            command, stdin=subprocess.PIPE, stdout=subprocess.PIPE, stderr=subprocess.PIPE, text=True
        )
        self._timeout = timeout_seconds
        self._asked = self._taken = 0
        self._answers: deque[str] = deque()
        self._errors: deque[str] = deque(maxlen=20)
        self._readers = [
            threading.Thread(target=kept.extend, args=(stream,), daemon=True)
            for kept, stream in ((self._answers, self._process.stdout), (self._errors, self._process.stderr))
        ]
        for reader in self._readers:
            reader.start()

    def _in_time(self, action: Callable, *arguments) -> None:
        """Do something that waits for the program, which is ended when it takes too long."""
        watch = threading.Timer(self._timeout, self._process.kill)
        watch.start()
        try:
            action(*arguments)
        except BrokenPipeError:
            pass  # it has ended, which its exit code and answers will tell
        finally:
            watch.cancel()

    def ask(self, lines: list[str]) -> None:
        self._asked += len(lines)
        self._in_time(self._process.stdin.write, "".join(f"{line}\n" for line in lines))
        self._in_time(self._process.stdin.flush)

    def answered(self, count: int) -> bool:
        """Whether the next ``count`` answers are there."""
        return len(self._answers) >= count

    def take(self, count: int) -> list[str]:
        self._taken += count
        return [self._answers.popleft() for _ in range(count)]

    def finish(self) -> None:
        """End the input and wait for the last answers; raises unless there is one for each line."""
        self._in_time(self._process.stdin.close)
        for reader in self._readers:
            self._in_time(reader.join)
        self._in_time(self._process.wait)
        if self._process.returncode != 0:
            raise ScorerError(f"scorer exited with {self._process.returncode}: {''.join(self._errors)[-500:]}")
        if self._taken + len(self._answers) != self._asked:
            raise ScorerError(f"scorer printed {self._taken + len(self._answers)} lines for {self._asked} inputs")

    def stop(self) -> None:
        self._process.kill()


def _run_command(command: list[str], timeout_seconds: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        program, waiting = None, deque()

        def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
            answers = program.take(len(batch)) if len(batch) else []
            return batch.append_column("predicted_close", pa.array(map(_to_float, answers), pa.float64()))

        try:
            for batch in batches:
                lines = batch["_line"].to_pylist()
                waiting.append(batch.drop_columns("_line"))
                if lines and program is None:
                    resolved = [sys.executable if part == PYTHON_PLACEHOLDER else part for part in command]
                    program = LineProgram(resolved, timeout_seconds)
                if lines:
                    program.ask(["null" if line is None else line for line in lines])
                while waiting and (not len(waiting[0]) or program.answered(len(waiting[0]))):
                    yield scored(waiting.popleft())
            if program is not None:
                program.finish()
            yield from map(scored, waiting)
        finally:
            if program is not None:
                program.stop()

    return score


def _to_float(text: str) -> float | None:
    text = text.strip()
    if not text:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def score_with_command(bars: DataFrame, command: list[str], timeout_seconds: float = 600.0) -> DataFrame:
    """Feed each bar's ``[o,h,l,v]`` line to ``command`` and read one number back per line.

    The command runs once per partition on the executors; an item
    ``"{python}"`` stands for the executor's own Python interpreter.  Bars leave as
    soon as they are answered, so a program that answers only at the end of its input
    makes the task hold its whole partition.  A non-zero exit, a different number of
    output lines than input lines, or a program that does not react for
    ``timeout_seconds`` fails the job.  An empty or unreadable output line gives a null
    prediction.  Arrow batches pass through unchanged, so NaN inputs stay NaN.
    """
    if not command:
        raise ValueError("command must name a program")
    ship_code_by_value()
    framed = bars.select(*BAR_COLUMNS, feature_line().alias("_line"))
    schema = T.StructType(
        list(bars.select(*BAR_COLUMNS).schema.fields) + [T.StructField("predicted_close", T.DoubleType())]
    )
    return framed.mapInArrow(_run_command(list(command), timeout_seconds), schema)


def score_with_python_model(bars: DataFrame, model) -> DataFrame:
    """Score bars with ``model.predict(frame)`` on frames of open, high, low, volume.

    The model is broadcast once per executor.  Rows with a null, NaN or
    infinite input get null without being passed to the model; predictions
    are rounded half to even to cents.
    """
    if not hasattr(model, "predict"):
        raise ValueError("model must have a predict(frame) method")
    ship_code_by_value()
    from pyspark import cloudpickle

    # cloudpickle also carries classes defined in a notebook or a function.
    shared = bars.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    @F.pandas_udf(T.DoubleType())
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        import pickle

        m = pickle.loads(shared.value)
        for frame in batches:
            values = frame[FEATURE_COLUMNS].astype("float64")
            usable = np.isfinite(values.to_numpy()).all(axis=1)
            out = np.full(len(frame), np.nan)
            if usable.any():
                raw = np.asarray(m.predict(values[usable].reset_index(drop=True)), dtype="float64")
                out[usable] = np.rint(raw * 100.0) / 100.0
            yield pd.Series(out, index=frame.index)

    features = F.struct(*[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])
    return bars.select(*BAR_COLUMNS, predict(features).alias("_p")).select(
        *BAR_COLUMNS, F.when(~F.isnan("_p"), F.col("_p")).alias("predicted_close")
    )


def line_scorer_command(model) -> list[str]:
    """A command running the bundled line scorer with a linear model's weights.

    The scorer's source travels inside the command, so executors need no
    file from this package.
    """
    import inspect

    from quotecast.scorers import line_scorer

    weights = [model.intercept, *model.weights]
    return [PYTHON_PLACEHOLDER, "-c", inspect.getsource(line_scorer), *[repr(float(w)) for w in weights]]
