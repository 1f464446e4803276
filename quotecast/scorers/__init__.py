"""Stand-alone scorers that plug into the external scoring operators.

``line_scorer`` is a program for ``score_with_command``: it reads feature
lines ``[open,high,low,volume]`` on stdin and prints one estimate per line.
``LinearFrameModel`` is an object for ``score_with_python_model``: its
``predict`` takes a pandas frame of open, high, low and volume.
"""

from quotecast.scorers.frame_model import LinearFrameModel

__all__ = ["LinearFrameModel"]
