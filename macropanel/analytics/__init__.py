"""Descriptive analyses of the daily quotes, the indicator releases and the yearly facts."""
