"""tessera: census and sales analytics on Spark DataFrames.

Subpackages:
  functions  column expressions (text cleaning, statistical formulas)
  sources    readers of delivered files and stored tables, result writers
  operators  reusable DataFrame operators
  plans      named jobs over the stored tables
  streaming  Structured Streaming jobs
"""
