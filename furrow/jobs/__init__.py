"""Jobs invoked by the CLI that read from input paths and write to output paths.

Each job returns a ``Report``, which maps titles to DataFrames or messages summarizing the run.
"""

from pyspark.sql import DataFrame

Report = dict[str, DataFrame | str]
