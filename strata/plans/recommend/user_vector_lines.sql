SELECT line FROM vectors
