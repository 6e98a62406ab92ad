"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from kestrel.session import OUTPUT_DIR_CONF, local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("*", shuffle_partitions=8, app_name="kestrel-tests")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set(OUTPUT_DIR_CONF, str(tmp_path_factory.mktemp("outputs")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
