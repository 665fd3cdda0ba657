import pickletools

import pytest
from pyspark.serializers import CloudPickleSerializer


def imported_modules(payload):
    """Yield the module name of each global that a pickle payload references."""
    stack, memo = [], []
    for opcode, arg, _ in pickletools.genops(payload):
        if opcode.name == "MEMOIZE":
            memo.append(stack[-1])
        elif opcode.name != "FRAME":
            if opcode.name == "STACK_GLOBAL":
                yield stack[-2]
            stack.append(memo[arg] if opcode.name.endswith("BINGET") else arg)


@pytest.fixture(autouse=True)
def tasks_need_no_copy_of_the_library(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, command):
        payload = original_dumps(serializer, command)
        assert not [
            module
            for module in imported_modules(payload)
            if module.startswith("cartilha")
        ]
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
