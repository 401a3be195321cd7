"""The jobs' logical plans, one function per question, over DataFrames."""
