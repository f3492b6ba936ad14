"""The four data mining analyses of the joined order lines, and their published outputs."""
