"""Pure-Python, cell-by-cell reference implementation of the demographic model, used to verify the Spark jobs."""

from collections import Counter, defaultdict
from collections.abc import Iterator

from cohortcast.domain import CELL, COHORT
from tests.comparison import fetch_sql_rows

MOBILE_CELL_TYPE = ("HHP", "N")


def compute_reference_projection(folder: str) -> dict[str, list[tuple]]:
    """Return the demographic job's expected rows per table for all projected years, keyed by dem_id, not run_id."""
    rates = defaultdict(dict)
    for row in fetch_sql_rows(folder, "plain_rates"):
        rates[row["dem_id"], row["yr"]][tuple(row[name] for name in COHORT)] = row
    base_populations = defaultdict(dict)
    for row in fetch_sql_rows(folder, "plain_cases"):
        projection_key = (
            row["dem_id"],
            row["region_id"],
            row["start_yr"],
            row["end_yr"],
        )
        base_populations[projection_key][tuple(row[name] for name in CELL)] = (
            row["persons"] or 0
        )

    tables = defaultdict(list)
    for (dem_id, region_id, start_yr, end_yr), base_cells in base_populations.items():
        cells = base_cells
        for yr in range(start_yr, end_yr + 1):
            rows = list(_project_one_year(cells, base_cells, rates[dem_id, yr]))
            cells = {row[:5]: row[5] for table, row in rows if table == "population"}
            for table, row in rows:
                tables[table].append((dem_id, region_id, yr, *row))
    return tables


def _sum_household_population(cells: dict) -> Counter:
    totals = Counter()
    for cell, persons in cells.items():
        totals[cell[:3]] += persons if cell[3] == "HHP" else 0
    return totals


def _project_one_year(
    cells: dict, base_cells: dict, rates: dict
) -> Iterator[tuple[str, tuple]]:
    def get_rate(cell: tuple, name: str, default: float | None = 0.0) -> float | None:
        value = rates.get(cell[:3], {}).get(name)
        return default if value is None else value

    aged = Counter()
    inflows = Counter()
    births_by_cell = Counter()
    deaths_by_cell = Counter()
    for cell, persons in cells.items():
        age, race, sex, *cell_type = cell
        if tuple(cell_type) != MOBILE_CELL_TYPE:
            deaths_by_cell[cell] = round(persons * get_rate(cell, "death_rate", 1.0))
            aged[(min(age, 101), *cell[1:])] += persons
            continue
        dout, fout, din, fin = (
            round(persons * get_rate(cell, name))
            for name in ("dout", "fout", "din", "fin")
        )
        yield "mig_out", (age, race, sex, dout, fout)
        yield "mig_in", (age, race, sex, din, fin)
        non_migrants = persons - dout - fout
        deaths_by_cell[cell] = round(non_migrants * get_rate(cell, "death_rate", 1.0))
        aged[(min(age + 1, 101), *cell[1:])] += non_migrants - deaths_by_cell[cell]
        inflows[cell] += din + fin
        if age == 0:
            aged[cell] += 0
        if sex == "F":
            births = round(non_migrants * get_rate(cell, "birth_rate"))
            male_births = (
                int(0.51 * births + get_rate(cell, "random_number"))
                if get_rate(cell, "fertile")
                else 0
            )
            births_by_cell[(0, race, "M", *MOBILE_CELL_TYPE)] += male_births
            births_by_cell[(0, race, "F", *MOBILE_CELL_TYPE)] += births - male_births

    for cell, newborns in births_by_cell.items():
        infant_deaths = round(newborns * get_rate(cell, "death_rate", 1.0))
        inflows[cell] += newborns - infant_deaths
        if get_rate(cell, "death_rate", None) is not None and any(
            other[:3] == cell[:3] for other in cells
        ):
            deaths_by_cell[cell] += infant_deaths
    yield from (
        ("dead_pop", (*cell, deaths)) for cell, deaths in deaths_by_cell.items()
    )

    projected = {cell: persons + inflows[cell] for cell, persons in aged.items()}
    household_pop = _sum_household_population(projected)
    base_household_pop = _sum_household_population(base_cells)
    for cell, persons in projected.items():
        if cell[3] in ("INS", "OTH"):
            ratio = (
                base_cells.get(cell, 0) / base_household_pop[cell[:3]]
                if base_household_pop[cell[:3]]
                else 0
            )
            persons = round(household_pop[cell[:3]] * ratio)
        yield "population", (
            *cell,
            persons,
            round(persons * get_rate(cell, "householder_rate")),
        )
