"""Queries that deduplicate the flat applicant table into companies using greedy leader clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesake.operators.greedy import GreedyClustering
from namesake.plans import deduplicate
from namesake.sources.stores import Export
from namesake.sources.warehouse import Warehouse
from namesake.tables import FLAT_APPLICANT


def deduplicate_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Run the deduplication job and return its mapping from each flat row to a contact and company."""
    target = Warehouse.scratch(spark)
    deduplicate.deduplicate_companies(Export(spark, folder), target)
    return target.read(deduplicate.COMPANY_MAP)


def legacy_company_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company mapping in legacy mode, which keeps empty tokens and treats null as the string ``None``."""
    target = Warehouse.scratch(spark)
    deduplicate.deduplicate_companies(Export(spark, folder), target, legacy=True)
    return target.read(deduplicate.COMPANY_MAP)


def unique_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per company, with the name and address of its cluster leader."""
    return GreedyClustering(Export(spark, folder).read(FLAT_APPLICANT)).companies


def company_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct contacts of each company."""
    return GreedyClustering(Export(spark, folder).read(FLAT_APPLICANT)).contacts


def leaders_versus_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components that greedy leader clustering splits into multiple companies."""
    return GreedyClustering(Export(spark, folder).read(FLAT_APPLICANT)).split_components
