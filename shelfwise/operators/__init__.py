"""Planning operators: functions from DataFrames to DataFrames or Columns."""
