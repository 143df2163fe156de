"""Inputs and outputs: the typed match archive, raw CSV deliveries and exports."""
