"""DataFrame-to-DataFrame operators. Inputs and outputs are lazy DataFrames unless a
function says it runs a job (fitting a model or a threshold)."""
