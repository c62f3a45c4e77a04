"""Report operators: functions from help-desk DataFrames to result DataFrames."""
