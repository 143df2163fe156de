"""Per-team building blocks: team rows, tallies, form, rates, running sums and ranking."""
