SELECT * FROM ${spells}
