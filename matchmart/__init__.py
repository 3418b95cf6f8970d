"""matchmart: a PySpark analytics library for head-to-head sports league data.

Raw league tables (teams, players, player profiles, games, schedule summaries and
extra game figures) are cleaned, audited, shaped into a star schema with one fact
row per team and game, profiled, and queried for rankings, momentum, consistency,
home advantage and scoring trends. Every operator is a lazy ``DataFrame ->
DataFrame`` function so Catalyst can prune, push down and fuse the whole plan.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]


def _ship_code_by_value() -> None:
    """Send this package's functions to Python workers by value.

    ``mapInPandas`` steps (spreadsheet decoding, ordered scans) run library functions
    on the executors; pickling them by value means the workers need only PySpark,
    pandas and pyarrow installed, not this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
