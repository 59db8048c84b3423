"""Ordered exclusion filters that determine which members are eligible for contact in a period.

Each segment has an ordered list of filters, and each filter references a source: a set of members to exclude.
A member is excluded at the first step whose source matches and is eligible if none does. Misconfiguration
fails closed: a segment with no filters, or with an unknown source, has no eligible members.

The number of joins is independent of the number of filters. Members are checked against every source once,
and each segment's filters are aggregated to the first step at which each source is used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    desc_nulls_first,
    explode,
    isnull,
    least,
    lit,
    map_from_arrays,
    row_number,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from loanreach.functions.dates import is_valid_period, period_end
from loanreach.functions.values import address, code, is_preapproved, is_set
from loanreach.operators import exclusions
from loanreach.operators.frames import union_by_name
from loanreach.operators.members import get_unidentified_members, deduplicate_people
from loanreach.operators.ruts import filter_valid_ruts, with_rut
from loanreach.operators.skew import join_lookup

# Built-in exclusion steps: the member has no valid RUT, or their segment has no filters configured.
INVALID_RUT = (0, "invalid_rut")
NO_CASCADE = (1, "no_cascade")

LABEL_COLUMNS = ("periodo", "rut", "segment", "step", "filter_name", "eligible")


def _fixed_step(step: tuple[int, str]) -> Column:
    return struct(lit(step[0]).alias("step"), lit(step[1]).alias("filter_name"))


@dataclass(frozen=True)
class FilterCascade:
    """Filter configuration and the exclusion lists that its sources reference.

    ``other_lists`` registers custom sources, mapping each upper-case name to a DataFrame with ``afiliado_rut``.
    """

    filters: DataFrame
    on_leave: DataFrame
    deceased: DataFrame
    employers: DataFrame
    blacklist: DataFrame
    other_lists: Mapping[str, DataFrame] = field(default_factory=dict)

    def steps(self) -> DataFrame:
        """Return the filters numbered from 1 within each segment, ordered by ``orden``, then ``id_filtro``."""
        segment_window = Window.partitionBy("segment").orderBy("orden", "id_filtro")
        return self.filters.withColumn("segment", code("segmento")).select(
            "id_filtro",
            "segment",
            row_number().over(segment_window).alias("step"),
            col("nombre_filtro").alias("filter_name"),
            code("fuente_filtro").alias("source"),
        )

    def steps_with_unknown_source(self) -> DataFrame:
        """Return the filters that reference an unknown source and therefore exclude every member."""
        return self.steps().where(self._is_unknown_source())

    def label(self, members: DataFrame) -> DataFrame:
        """Label each member in each valid period with the step that excludes them, or as eligible.

        Returns ``LABEL_COLUMNS`` plus ``preaprobado`` and ``oficina`` from the row kept by deduplication.
        """
        members = members.where(is_valid_period("periodo"))
        sources = self._sources

        def get_first_step(condition: Column) -> Column:
            return F.min(when(condition, struct("step", "filter_name")))

        first_steps = (
            self.steps()
            .groupBy("segment")
            .agg(
                count("*").alias("n_steps"),
                get_first_step(self._is_unknown_source()).alias("unknown_step"),
                *[
                    get_first_step(col("source") == source).alias(f"step_{i}")
                    for i, source in enumerate(sources)
                ],
            )
        )
        matching_steps = [
            when(is_match, col(f"step_{i}"))
            for i, is_match in enumerate(sources.values())
        ]
        exclusion_step = when(
            col("n_steps").isNull(), _fixed_step(NO_CASCADE)
        ).otherwise(least("unknown_step", *matching_steps))
        identified = join_lookup(
            self._screen(members), first_steps, "segment"
        ).withColumn("exit", exclusion_step)
        unidentified = get_unidentified_members(members).withColumn(
            "exit", _fixed_step(INVALID_RUT)
        )
        labelled = union_by_name([identified, unidentified]).select(
            "*", "exit.*", isnull("exit").alias("eligible")
        )
        return labelled.select(*LABEL_COLUMNS, "preaprobado", "oficina")

    def eligible(self, members: DataFrame) -> DataFrame:
        """Return the period, RUT, segment, credit limit and office of members who pass every filter."""
        return (
            self.label(members)
            .where("eligible")
            .drop("step", "filter_name", "eligible")
        )

    def waterfall(self, labelled: DataFrame, periods: Sequence[int]) -> DataFrame:
        """Count members entering, removed and remaining at each step, including steps with no removals."""
        group_cols = ["periodo", "segment"]
        row_step = struct("step", "filter_name")

        # Segments with filters report step 0 and every configured step in every period.
        configured = (
            self.steps()
            .withColumn("periodo", explode(lit(list(periods)).cast("array<int>")))
            .select(
                *group_cols,
                explode(array(_fixed_step(INVALID_RUT), row_step)).alias("shown"),
            )
        )

        # Segments with members report step 0, NO_CASCADE if they have no filters, and each observed exclusion step.
        filter_counts = self.steps().groupBy("segment").agg(count("*").alias("n_steps"))
        fallback = when(col("n_steps").isNull(), _fixed_step(NO_CASCADE))
        observed = (
            labelled.groupBy(*group_cols, "step", "filter_name")
            .count()
            .join(filter_counts, "segment", "left")
            .withColumn(
                "shown",
                explode(
                    array_distinct(array(_fixed_step(INVALID_RUT), fallback, row_step))
                ),
            )
            .select(
                *group_cols,
                "shown",
                when(col("shown") == row_step, col("count")).alias("leaving"),
            )
        )

        # Treat eligible members as removed at a final null step, so that a reverse cumulative sum of
        # removals gives the number entering each step.
        reverse_window = Window.partitionBy(group_cols).orderBy(
            desc_nulls_first("step")
        )
        return (
            union_by_name([configured, observed])
            .groupBy(*group_cols, "shown.step", "shown.filter_name")
            .agg(zeroifnull(F.sum("leaving")).alias("removed"))
            .select(
                *group_cols,
                "step",
                "filter_name",
                F.sum("removed").over(reverse_window).alias("entering"),
                "removed",
            )
            .withColumn("remaining", col("entering") - col("removed"))
            .where(col("step").isNotNull())
        )

    def impact(self, members: DataFrame) -> DataFrame:
        """Count the people each filter matches, matches first, and matches exclusively."""
        sources = self._sources
        # People in a segment who match the same sources have the same outcome, so pre-aggregate to counts.
        profiles = (
            self._screen(members)
            .groupBy("segment", array(*sources.values()).alias("profile"))
            .count()
        )
        match_by_source = map_from_arrays(lit(list(sources)), "profile")
        is_match = self._is_unknown_source() | try_element_at(match_by_source, "source")
        step_matches = (
            self.steps()
            .join(profiles, "segment", "left")
            .withColumn("holds", is_set(is_match))
        )

        profile_window = Window.partitionBy("segment", "profile")
        matching_step = when(col("holds"), col("step"))
        step_matches = step_matches.withColumns(
            {
                "first": F.min(matching_step).over(profile_window),
                "last": F.max(matching_step).over(profile_window),
            }
        )

        def count_people(condition: Column) -> Column:
            return zeroifnull(F.sum(when(condition, col("count"))))

        is_first = col("step") == col("first")
        return step_matches.groupBy("id_filtro", "segment", "step").agg(
            count_people(col("holds")).alias("held"),
            count_people(is_first).alias("removed"),
            count_people(is_first & (col("step") == col("last"))).alias("regained"),
        )

    def _lists(self) -> dict[str, DataFrame]:
        """Return the exclusion lists that apply to every period, keyed by source name."""
        return {"LEAVE": self.on_leave, "BLACKLIST": self.blacklist, **self.other_lists}

    @cached_property
    def _sources(self) -> dict[str, Column]:
        """The exclusion predicate for each source, evaluated against the output of ``_screen``."""
        list_predicates = {
            source: is_set(f"listed_{i}") for i, source in enumerate(self._lists())
        }
        return list_predicates | {
            "BLACKLIST": list_predicates["BLACKLIST"] | col("address_listed"),
            "DECEASED": is_set(col("died_on") <= period_end("periodo")),
            "EMPLOYER": col("employer_left"),
            "NOT_PREAPPROVED": ~is_preapproved(),
        }

    def _is_unknown_source(self) -> Column:
        return ~col("source").isin(list(self._sources))

    def _screen(self, members: DataFrame) -> DataFrame:
        """Deduplicate members and enrich them with exclusion data matched by RUT, email address and employer."""
        disaffiliated = exclusions.get_employers_by_status(
            self.employers, [exclusions.STATUS_DISAFFILIATED]
        )
        blacklisted_emails = exclusions.get_blacklisted_addresses(self.blacklist)
        df = with_rut(members, "empresa_rut", "employer_rut").withColumn(
            "address", address("email")
        )
        df = join_lookup(
            df, blacklisted_emails.withColumn("address_listed", lit(True)), "address"
        )
        df = join_lookup(
            df, disaffiliated.withColumn("employer_left", lit(True)), "employer_rut"
        )
        people = deduplicate_people(df, any_row=["address_listed", "employer_left"])
        return people.join(self._listings(), "rut", "left")

    def _listings(self) -> DataFrame:
        """Aggregate all person-level exclusion lists to one row per RUT, so members need only one join."""
        deaths = filter_valid_ruts(self.deceased, "afiliado_rut").select(
            "rut", "fecha_defuncion"
        )
        tagged_lists = [
            filter_valid_ruts(exclusion_list, "afiliado_rut").select(
                "rut", lit(i).alias("list")
            )
            for i, exclusion_list in enumerate(self._lists().values())
        ]
        return (
            union_by_name([deaths, *tagged_lists])
            .groupBy("rut")
            .agg(
                F.min("fecha_defuncion").alias("died_on"),
                *[
                    bool_or(col("list") == i).alias(f"listed_{i}")
                    for i in range(len(tagged_lists))
                ],
            )
        )
