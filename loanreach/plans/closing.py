"""Monthly close: blacklist refresh, targeting, validation and measurement as one resumable job."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from loanreach.functions.dates import before_period, int_date, shift_period
from loanreach.functions.values import is_set
from loanreach.operators.campaigns import build_roster, starting_in
from loanreach.operators.cascade import FilterCascade
from loanreach.operators.feed import find_new_unsubscribers
from loanreach.operators.members import select_members
from loanreach.operators.rules import build_error_log_entries
from loanreach.plans.engagement import update_contact_state
from loanreach.plans.measurement import store_placements
from loanreach.plans.targeting import CASCADE_TABLES, read_cascade
from loanreach.plans.validation import check_cascade, closing_time
from loanreach.sources.declared import VALIDATION_ERRORS
from loanreach.sources.files import Folder
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import leaves_no_scratch, literal_table
from loanreach.sources.store import Outputs

INPUT_TABLES = (
    "members",
    *CASCADE_TABLES.values(),
    "validation_rules",
    "campaigns",
    "activity",
    "contacts",
    "loans",
)


@leaves_no_scratch
def monthly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202401
) -> DataFrame:
    """Run the six stages of the monthly close and return the row count of each stage's output table.

    Tables are written to ``<output_dir>/<period>``. Each completed stage writes a marker file with its row count
    to ``finished_stages`` in that directory. An interrupted run resumes from the first stage without a marker.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir).within(str(period))
    period_close = _PeriodClose(inputs, outputs, period, shift_period(period, 1))
    inputs.check(*INPUT_TABLES)

    stage_markers = Folder(spark, outputs.path("finished_stages"))
    row_counts = []
    for stage, run_stage in period_close.stages().items():
        if not stage_markers.has(stage):
            run_stage()
            stage_markers.publish_text(stage, str(outputs.table(stage).read().count()))
        row_counts.append((stage, int(stage_markers.read_text(stage))))
    return literal_table(spark, row_counts, "stage string, n_rows bigint")


@dataclass(frozen=True)
class _PeriodClose:
    """The stages of a monthly close. Rows dated after the period are excluded; undated rows are included."""

    inputs: Inputs
    outputs: Outputs
    period: int
    next_period: int

    def stages(self) -> dict[str, Callable[[], None]]:
        """Map each stage's output table to the method that writes it, in execution order."""
        return {
            "blacklist": self.refresh_blacklist,
            "labelled": self.label_members,
            "validation_errors": self.validate,
            "roster": self.build_next_roster,
            "contacts": self.merge_contacts,
            "placements": self.credit_loans,
        }

    def refresh_blacklist(self) -> None:
        blacklist = self.inputs.read("blacklist")
        campaigns = self.inputs.read("campaigns")
        new_unsubscribers = find_new_unsubscribers(
            blacklist, self._activity(), campaigns
        )
        self.outputs.table("blacklist").replace(
            blacklist.unionByName(new_unsubscribers)
        )

    def label_members(self) -> None:
        members = select_members(self.inputs.read("members"), self.period)
        self.outputs.table("labelled").replace(self._cascade().label(members))

    def validate(self) -> None:
        results = check_cascade(
            self.inputs, self._cascade(), self._stored("labelled"), [self.period]
        )
        error_entries = build_error_log_entries(results, closing_time(self.period))
        self.outputs.table("validation_errors").replace(
            error_entries.select(VALIDATION_ERRORS.columns)
        )

    def build_next_roster(self) -> None:
        upcoming_campaigns = starting_in(
            self.inputs.read("campaigns"), self.next_period
        )
        eligible = self._stored("labelled").where("eligible")
        self.outputs.table("roster").replace(
            build_roster(eligible, upcoming_campaigns, months_ahead=1)
        )

    def merge_contacts(self) -> None:
        contacts = self._so_far("contacts", "gst_fecha")
        update_contact_state(
            self.outputs, contacts, self._activity(), self.inputs.read("campaigns")
        )

    def credit_loans(self) -> None:
        store_placements(
            self.outputs, self._so_far("loans", "placed_at"), self._stored("contacts")
        )

    def _stored(self, stage: str) -> DataFrame:
        return self.outputs.table(stage).read()

    def _cascade(self) -> FilterCascade:
        return replace(read_cascade(self.inputs), blacklist=self._stored("blacklist"))

    def _activity(self) -> DataFrame:
        # Only the few integer dates past the period need parsing, to distinguish later dates from invalid ones.
        action_date = col("ges_fecha_accion")
        is_after_period = (action_date > self.next_period * 100) & int_date(
            action_date
        ).isNotNull()
        return self.inputs.read("activity").where(~is_set(is_after_period))

    def _so_far(self, table_name: str, time_col: str) -> DataFrame:
        return self.inputs.read(table_name).where(
            isnull(time_col) | before_period(time_col, self.next_period)
        )
