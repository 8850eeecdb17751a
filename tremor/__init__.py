"""tremor: Spark-native processing of geolocated event feeds such as seismic catalogues.

The library lands GeoJSON feed replies, flattens and deduplicates them into reload-safe
silver tables, enriches events with a country code and a significance class, and serves
the summaries a seismic report needs.  Every operator is a function from DataFrames (or
Columns) to DataFrames (or Columns); jobs in :mod:`tremor.plans` and
:mod:`tremor.streaming` chain them over tables read from a folder.
"""

from tremor.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
