SELECT * FROM ${revised}
