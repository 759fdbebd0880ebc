"""Business reports over the gold rollup or accepted trips. Inputs need not be materialized."""
