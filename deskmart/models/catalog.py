"""Catalog that connects a warehouse's models to their sources."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.models import analysis, enrichment, fact, geography, staging
from deskmart.models.closes import build_nearest_close_spans, with_nearest_close
from deskmart.models.fact import FACT_COLUMNS
from deskmart.models.identity import (
    IDENTITY_COLUMNS,
    InvestorDirectory,
    filter_candidate_investors,
)
from deskmart.models.labels import match_labels_to_partners
from deskmart.models.versions import current_tickets, latest_versions
from deskmart.operators.joins import lookup
from deskmart.operators.key_filter import filter_by_keys
from deskmart.session import run_together
from deskmart.sources.schemas import TICKET_COLUMNS
from deskmart.sources.tables import Sources
from deskmart.storage.scratch import materialize
from deskmart.storage.shards import DateShards
from deskmart.storage.warehouse import Warehouse


class ModelCatalog:
    """Exposes each model as a DataFrame, reading only the sources it depends on.

    If a mart already exists in the warehouse directory, the methods that return tickets read it instead of
    rematching every ticket. Nothing is written to the warehouse unless every source in use has its required columns.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = spark
        self.sources = Sources(spark, source_dir)
        self.warehouse = Warehouse(spark, warehouse_dir, self.sources.verify_opened)
        self._pinned = False
        self._requesters: DataFrame | None = None

    def pin_lookups(self) -> None:
        """Materialize the marts' lookup tables on first use, so they are computed only once.

        Later batches reuse them, and Spark knows their actual size when it chooses a join strategy.
        """
        self._pinned = True

    def pin_requesters(self, *ticket_columns: str) -> None:
        """Materialize `requesters` for reuse. If `ticket_columns` are given, keep only them and the identity columns."""
        df = self.requesters()
        self._requesters = materialize(
            df.select(*ticket_columns, *IDENTITY_COLUMNS) if ticket_columns else df
        )

    def _lookup_table(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._pinned else df

    # Staging

    @cached_property
    def tickets(self) -> DataFrame:
        """Cleaned tickets from the help desk snapshot."""
        return staging.tickets(self.sources["tickets"])

    @cached_property
    def changed_raw_tickets(self) -> DataFrame | None:
        """The latest version of each ticket in the change feed, if the sources include one."""
        if "ticket_updates" not in self.sources:
            return None
        return materialize(latest_versions(self.sources["ticket_updates"]))

    @cached_property
    def current_raw_tickets(self) -> DataFrame:
        """Raw snapshot tickets, with the change feed applied if the sources include one."""
        snapshot = self.sources["tickets"]
        updates = self.changed_raw_tickets
        return snapshot if updates is None else current_tickets(snapshot, updates)

    @cached_property
    def status_changes(self) -> DataFrame:
        """Cleaned status changes, not deduplicated."""
        return staging.status_changes(self.sources["ticket_status_history"])

    @cached_property
    def investors(self) -> DataFrame:
        """Cleaned investors."""
        return staging.investors(self.sources["investors"])

    @cached_property
    def entities(self) -> DataFrame:
        """Cleaned legal entities."""
        return staging.entities(self.sources["entities"])

    @cached_property
    def partners(self) -> DataFrame:
        """Cleaned partners."""
        return staging.partners(self.sources["partners"])

    @cached_property
    def managers(self) -> DataFrame:
        """Cleaned relationship managers."""
        return staging.managers(self.sources["relationship_managers"])

    @cached_property
    def closes(self) -> DataFrame:
        """Cleaned fund closes."""
        return staging.fund_closes(self.sources["fund_closes"])

    @cached_property
    def countries(self) -> DataFrame:
        """Cleaned country reference data."""
        return staging.countries(self.sources["countries"])

    # Intermediate

    @cached_property
    def managed_investors(self) -> DataFrame:
        """All investors, with their manager where they have one."""
        return enrichment.with_manager(self.investors, self.managers)

    @cached_property
    def investor_entities(self) -> DataFrame:
        """All investors, with their entity and its `partner_id`."""
        return enrichment.with_entity(self.investors, self.entities)

    @cached_property
    def enriched_investors(self) -> DataFrame:
        """All investors with manager, entity and partner."""
        with_entity = enrichment.with_entity(
            self.managed_investors.drop("rm_id"), self.entities
        )
        reordered = with_entity.select(
            *with_entity.drop("partner_id").columns, "partner_id"
        )
        return enrichment.with_partner(reordered, self.partners)

    @cached_property
    def enriched_closes(self) -> DataFrame:
        """All fund closes with their partner's name."""
        leading_cols = (
            "close_id",
            "fund_id",
            "fund_name",
            "partner_id",
            "partner_name",
        )
        return enrichment.with_partner(self.closes, self.partners).select(
            *leading_cols, *self.closes.drop(*leading_cols).columns
        )

    @cached_property
    def close_spans(self) -> DataFrame:
        """Each partner's closes, with the date range in which each is the nearest close."""
        return self._lookup_table(build_nearest_close_spans(self.closes))

    @cached_property
    def resolved_countries(self) -> DataFrame:
        """Each distinct investor country name, with its country code and resolution method."""
        return self._lookup_table(
            geography.resolve_countries(
                self.investors, self.countries, self.sources["country_aliases"]
            )
        )

    @cached_property
    def places(self) -> DataFrame:
        """Each distinct `country` value with its code, region and time zone."""
        return self._lookup_table(
            geography.places(self.resolved_countries, self.countries)
        )

    @cached_property
    def resolved_requesters(self) -> DataFrame:
        """The investor match for each snapshot ticket, always computed from the sources."""
        directory = InvestorDirectory.of(
            self.managed_investors,
            entity="entity_id",
            manager="relationship_manager_id",
        )
        return directory.identify(self.tickets).select(
            "ticket_id",
            "requester_type",
            "resolution_method",
            F.col("manager").isNotNull().alias("has_relationship_manager"),
            F.col("investor_id").alias("resolved_investor_id"),
            F.col("entity").alias("resolved_entity_id"),
        )

    @cached_property
    def directory(self) -> InvestorDirectory:
        """Lookup from each email address and name to its top-ranked investor."""
        directory = InvestorDirectory.of(self.managed_investors)
        return directory.materialized() if self._pinned else directory

    @cached_property
    def investor_context(self) -> DataFrame:
        """Investor attributes included in the fact table."""
        profiles = enrichment.with_partner(self.investor_entities, self.partners)
        return self._lookup_table(fact.investor_context(profiles))

    # Marts

    def fact_of(self, raw_tickets: DataFrame) -> DataFrame:
        """Build fact rows from raw tickets, preserving columns outside the ticket schema, such as `updated_at`."""
        extra_cols = [
            name for name in raw_tickets.columns if name not in TICKET_COLUMNS
        ]
        tickets = staging.tickets(raw_tickets)
        return fact.ticket_fact(tickets, *self._fact_lookups(tickets), extra_cols)

    def sharded_fact_of(self, raw_tickets: DataFrame) -> DateShards:
        """Build the `fact_of` rows as shards, for jobs that need every column. Each ticket is shuffled only once."""
        extra_cols = [
            name for name in raw_tickets.columns if name not in TICKET_COLUMNS
        ]
        self.pin_lookups()
        shards, lookups = run_together(
            self.spark,
            lambda: DateShards.of(
                raw_tickets, to_calendar_date("created_at"), ["ticket_id"]
            ),
            lambda: self._fact_lookups(staging.tickets(raw_tickets)),
        )
        return fact.build_sharded_fact(
            shards.prepare(staging.tickets), *lookups, extra_cols
        )

    def _fact_lookups(self, tickets: DataFrame) -> list:
        return run_together(
            self.spark,
            lambda: self.directory,
            lambda: self.investor_context,
            lambda: materialize(match_labels_to_partners(tickets, self.partners)),
        )

    def fact_of_batch(self, raw_tickets: DataFrame) -> DataFrame:
        """Like `fact_of`, for a small batch of tickets. Lookups are limited to the batch's candidate investors."""
        batch = materialize(raw_tickets)
        return self._narrowed_to(batch).fact_of(batch)

    def sharded_fact_of_batch(self, raw_tickets: DataFrame) -> DateShards:
        """Like `fact_of_batch`, for a batch spanning many days. Each ticket is shuffled only once."""
        batch = materialize(raw_tickets)
        return self._narrowed_to(batch).sharded_fact_of(batch)

    def _narrowed_to(self, batch: DataFrame) -> ModelCatalog:
        batch_catalog = ModelCatalog(self.spark, self.sources.folder.path)
        batch_catalog.sources = self.sources
        tickets = staging.tickets(batch)
        if self._pinned:
            batch_catalog.directory = self.directory.asked_by(tickets).materialized()
            batch_catalog.investor_context = materialize(
                filter_by_keys(
                    self.investor_context, batch_catalog.directory.investor_ids()
                )
            )
        else:
            batch_catalog.managed_investors = materialize(
                filter_candidate_investors(self.managed_investors, tickets)
            )
            batch_catalog.investors = batch_catalog.managed_investors.select(
                *self.investors.columns
            )
        return batch_catalog

    def analysis_of(self, fact_df: DataFrame, day: date | None = None) -> DataFrame:
        """Build analysis rows for a full fact table, or only for its tickets created on `day`."""
        ranked, places, close_spans = run_together(
            self.spark,
            lambda: (
                analysis.with_history(fact_df)
                if day is None
                else analysis.get_day_with_history(fact_df, day)
            ),
            lambda: self.places,
            lambda: self.close_spans,
        )
        return analysis.ticket_analysis(ranked, places, close_spans)

    def sharded_analysis_of(self, stored_fact: DateShards) -> DateShards:
        """Build the `analysis_of` rows as shards, for jobs that need every column. Full fact rows are not shuffled."""
        places, close_spans = run_together(
            self.spark, lambda: self.places, lambda: self.close_spans
        )
        return analysis.build_sharded_analysis(stored_fact, places, close_spans)

    def fact(self) -> DataFrame:
        """Return the ticket fact table."""
        table = self.warehouse.fact
        return table.read() if table.exists() else self.fact_of(self.sources["tickets"])

    def marts(
        self, fact_columns: Collection[str] = FACT_COLUMNS
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ticket fact and analysis tables, computing the fact table at most once.

        If the fact table is not stored, only `fact_columns` are populated, so list every column the caller depends on.
        """
        fact_df = self.fact()
        if not self.warehouse.fact.exists():
            select_exprs = (
                name if name in fact_columns else f"cast(null as {dtype}) as {name}"
                for name, dtype in fact_df.dtypes
            )
            fact_df = materialize(fact_df.select(*fact_columns)).selectExpr(
                *select_exprs
            )
        analysis_table = self.warehouse.analysis
        return fact_df, (
            analysis_table.read()
            if analysis_table.exists()
            else self.analysis_of(fact_df)
        )

    def register_views(self) -> None:
        """Register every model as a temporary view for Spark SQL queries."""
        fact_df, analysis_df = self.marts()
        views = {
            "clean_tickets": self.tickets,
            "clean_investors": self.investors,
            "clean_entities": self.entities,
            "clean_partners": self.partners,
            "clean_managers": self.managers,
            "clean_fund_closes": self.closes,
            "clean_countries": self.countries,
            "enriched_investors": self.enriched_investors,
            "enriched_fund_closes": self.enriched_closes,
            "resolved_requesters": self.resolved_requesters,
            "resolved_countries": self.resolved_countries,
            "ticket_fact": fact_df,
            "ticket_analysis": analysis_df,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    # Subsets of the marts, for reports that need only some of their columns

    def ticket_rows(self) -> DataFrame:
        """Return cleaned tickets from the stored fact table if it exists, else from staging, without matching them."""
        return (
            self.fact().select(*self.tickets.columns)
            if self.warehouse.fact.exists()
            else self.tickets
        )

    def requesters(self, **attributes: str) -> DataFrame:
        """Return all cleaned tickets with their investor. `attributes` maps output names to investor columns."""
        if self._requesters is not None and not attributes:
            return self._requesters
        if not self.warehouse.fact.exists():
            return InvestorDirectory.of(self.managed_investors, **attributes).identify(
                self.tickets
            )
        tickets = self.fact().select(*self.tickets.columns, *IDENTITY_COLUMNS)
        if not attributes:
            return tickets
        attribute_cols = (
            F.col(source).alias(name) for name, source in attributes.items()
        )
        return lookup(
            tickets,
            self.managed_investors.select("investor_id", *attribute_cols),
            "investor_id",
        )

    def investor_tickets(self, **attributes: str) -> DataFrame:
        """Return the rows of `requesters` that have an investor."""
        return analysis.filter_investor_tickets(self.requesters(**attributes))

    def investor_fact(self) -> DataFrame:
        """Return the fact rows that have an investor."""
        return analysis.filter_investor_tickets(self.fact())

    def partner_fact(self) -> DataFrame:
        """Return the fact rows that have an investor and a partner."""
        return self.investor_fact().where(F.col("partner_id").isNotNull())

    def located_tickets(self) -> DataFrame:
        """Return investor tickets with the analysis table's ticket, identity and geography columns."""
        if self.warehouse.analysis.exists():
            return self.warehouse.analysis.read()
        return geography.with_geography(
            self.investor_tickets(country="country"), self.places
        )

    def close_tickets(self) -> DataFrame:
        """Return investor tickets with the analysis table's ticket, partner and nearest-close columns."""
        if self.warehouse.analysis.exists():
            return self.warehouse.analysis.read()
        return with_nearest_close(self.investor_fact(), self.close_spans)
