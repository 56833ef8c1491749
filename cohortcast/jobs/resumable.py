"""A checkpointed demographic forecast that can be interrupted at any point and resumed.

A year is committed once it is listed in ``finished_years``, which happens only after its cells are
saved. Cells of an uncommitted year are never used to resume, and are overwritten when that year
is projected. Every saved cell includes its base-year INS or OTH ratio, so a restart needs only the
last committed year.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import BASE_REGION
from cohortcast.operators import projection
from cohortcast.operators.demography import with_group_quarters_ratio
from cohortcast.operators.scenarios import (
    explode_scenario_years,
    get_runnable_scenarios,
    get_scenario_cells,
)
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import ResultStore
from cohortcast.sources.workspace import materialize

YEARS_PER_CHECKPOINT = 10


class ResumableForecast:
    """A forecast of all runnable scenarios, with its progress checkpointed in ``store``."""

    def __init__(self, inputs: Inputs, store: ResultStore):
        self._inputs = inputs
        self._scenarios = get_runnable_scenarios(inputs)
        self._finished = store.table("finished_years")
        self.population = store.table("scenario_population")

    def finish(self, years_per_save: int = YEARS_PER_CHECKPOINT) -> DataFrame:
        """Project the remaining years and return the saved cells. A failure loses at most ``years_per_save`` years."""
        self.save_base_year()
        while self.advance(years_per_save):
            pass
        return self.population.read()

    def save_base_year(self) -> None:
        """Save the base-year cells of scenarios that have no checkpoint yet."""
        new_scenarios = self._scenarios.join(
            self._finished.read(), "dem_id", "left_anti"
        )
        if new_scenarios.isEmpty():
            return
        base_yr = F.col("start_yr") - 1
        base_cells = with_group_quarters_ratio(
            self._inputs.base_cells(together=projection.BASE_LADDER), BASE_REGION
        )
        cells = get_scenario_cells(self._inputs, new_scenarios, base_cells)
        self.save(
            cells.fillna(0, ["persons", "households"]).withColumn("yr", base_yr),
            new_scenarios.withColumn("yr", base_yr),
        )

    def advance(self, num_years: int) -> bool:
        """Project and save up to ``num_years`` more years of each started scenario; return False if none remain."""
        pending_scenarios = self.due(num_years)
        if pending_scenarios.isEmpty():
            return False
        self.save(
            self.project(pending_scenarios),
            pending_scenarios.withColumn("yr", explode_scenario_years()),
        )
        return True

    def due(self, num_years: int) -> DataFrame:
        """Return the unfinished scenarios, with start_yr and end_yr narrowed to their next ``num_years`` years."""
        if num_years < 1:
            raise ValueError("a forecast advances by at least one year")
        checkpoints = (
            self._finished.read().groupBy("dem_id").agg(F.max("yr").alias("reached"))
        )
        year_bounds = {
            "start_yr": F.col("reached") + 1,
            "end_yr": F.least("end_yr", F.col("reached") + num_years),
        }
        pending_scenarios = self._scenarios.join(checkpoints, "dem_id").where(
            "reached < end_yr"
        )
        return materialize(pending_scenarios.withColumns(year_bounds), "due-scenarios")

    def project(self, pending_scenarios: DataFrame) -> DataFrame:
        """Project the cells of ``pending_scenarios``, starting from each one's last committed year."""
        checkpoint_keys = pending_scenarios.select(
            "dem_id", F.col("reached").alias("yr")
        )
        starting_cells = self.population.read_matching(checkpoint_keys)
        # Overflowed counts were saved as null; restore them as infinity so they do not restart from 0.
        starting_cells = starting_cells.withColumn(
            "persons", F.coalesce("persons", F.lit(math.inf))
        )
        return projection.existing_cells(
            projection.project_from(self._inputs, pending_scenarios, starting_cells)
        )

    def save(self, cells: DataFrame, scenario_years: DataFrame) -> None:
        """Overwrite the cells of ``scenario_years``, and only then commit those years to ``finished_years``."""
        self.population.replace(cells, by=["dem_id", "yr"], scope=scenario_years)
        self._finished.append(scenario_years)
