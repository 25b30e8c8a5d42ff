"""Column-level functions: JSON fields, keys, time controls, clocks and timestamps."""

from rookline.functions.scalars import *
