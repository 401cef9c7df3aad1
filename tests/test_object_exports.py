"""Exports of planning objects, structure parts and inspection media against SQL, and their files."""

import glob
import xml.etree.ElementTree as ET

import pytest

from helpers import assert_same, data_dir
from rivulet.plans.multiplicities import VALIDATE_MULTIPLICITIES_SQL, validate_multiplicities
from rivulet.plans.water_assets import EXPORT_WATER_ASSETS_SQL, export_water_assets


def test_multiplicities(spark):
    assert_same(validate_multiplicities(spark, data_dir("odd")), data_dir("odd"), VALIDATE_MULTIPLICITIES_SQL)
