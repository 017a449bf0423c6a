"""Models learned from telemetry: baselines, forecasts, templates and clusters."""
