import pytest

from tabulyst.sources.sinks import read_published_table


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def report(spark, output_dir):
    """``report(name)`` reads a table published to ``output_dir`` as a pandas DataFrame."""
    return (
        lambda name: read_published_table(spark, output_dir, name).toArrow().to_pandas()
    )
