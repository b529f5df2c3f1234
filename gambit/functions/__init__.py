"""Column expressions: parsing, recoding, binning, flags and exact rounding."""

from gambit.functions.columns import *
from gambit.functions.columns import __all__
