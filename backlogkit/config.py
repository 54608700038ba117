"""Labels, placeholders and role rules shared by the whole package."""

from __future__ import annotations

#: Placeholder for a missing office or maintenance type.
NOT_GIVEN = "NÃO INFORMADA"
#: Placeholder for equipment with no non-blank value.
EQUIPMENT_NOT_GIVEN = "NÃO INFORMADO"
#: Hold tag of an order without a hold reason.
NO_HOLD_TAG = "(Sem pendência)"

#: The eleven text roles of a feed line, under the names landed lines use.
ROLE_COLUMNS = (
    "oficina", "os", "situacao", "abertura", "fechamento", "tipomanutencao",
    "equipamento", "requisicao", "pendencia", "inicio_pendencia", "fim_pendencia",
)

#: Feed A names its columns by role. Feed B has names of its own for all but the hold reason.
OTHER_HEADERS = {
    "oficina": "unidade_executora", "os": "no_os", "situacao": "status", "abertura": "data_de_abertura",
    "fechamento": "data_conclusao", "tipomanutencao": "tipo_de_manutencao", "equipamento": "patrimonio",
    "requisicao": "solicitacao", "inicio_pendencia": "inicio_da_pendencia", "fim_pendencia": "encerramento_pendencia",
}

#: Every column a feed record can have, by normalised header: those of feed A, then those only feed B has.
FEED_COLUMNS = (*ROLE_COLUMNS[:3], "codigo_situacao", *ROLE_COLUMNS[3:], "observacao", *OTHER_HEADERS.values())

#: Report sizes: (default, maximum) groups shown.
TOP_CLIENTS = (30, 200)
TOP_EQUIPMENT = (30, 200)
TOP_TYPES = (20, 100)
TOP_HOLDS = (20, 100)
